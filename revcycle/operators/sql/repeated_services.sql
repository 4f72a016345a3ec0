WITH lines AS (
  SELECT *, CAST(service_from AS DATE) AS service_date,
         list_sort(list_distinct(list_filter([modifier1, modifier2, modifier3, modifier4], lambda m: m IS NOT NULL))) AS given
  FROM claim_line_fact
  WHERE member_id IS NOT NULL AND provider_id IS NOT NULL AND cpt_code IS NOT NULL AND service_from IS NOT NULL
    AND claim_status IS DISTINCT FROM 'Voided')
SELECT member_id, provider_id, cpt_code, service_date, coalesce(array_to_string(given, ','), '') AS modifiers,
       count(*) AS lines, count(DISTINCT claim_id) AS claims,
       CAST(sum(coalesce(billed_amount, 0)) AS DECIMAL(38,2)) AS billed_total,
       CAST(sum(coalesce(paid_amount_final, 0)) AS DECIMAL(38,2)) AS paid_total,
       CAST(sum(coalesce(paid_amount_final, 0)) - max(coalesce(paid_amount_final, 0)) AS DECIMAL(38,2)) AS excess_paid
FROM lines WHERE NOT list_has_any(given, ['76', '77', '91'])
GROUP BY member_id, provider_id, cpt_code, service_date, given HAVING count(*) > 1
