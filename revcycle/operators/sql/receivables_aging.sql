WITH month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-06-02', INTERVAL 1 MONTH) r(m)),
headers_then AS (
  SELECT e.month_end, h.* FROM month_ends e JOIN claim_header_history h ON CAST(h._ingested_at AS DATE) <= e.month_end
  QUALIFY row_number() OVER (
    PARTITION BY month_end, claim_id
    ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST,
      member_id DESC NULLS LAST, payer_id DESC NULLS LAST, provider_id DESC NULLS LAST,
      billing_npi DESC NULLS LAST, rendering_npi DESC NULLS LAST, taxonomy_code DESC NULLS LAST,
      tin DESC NULLS LAST, claim_type DESC NULLS LAST, service_from DESC NULLS LAST,
      service_to DESC NULLS LAST, place_of_service DESC NULLS LAST, facility_type_code DESC NULLS LAST,
      claim_frequency_code DESC NULLS LAST, claim_submit_date DESC NULLS LAST, claim_status DESC NULLS LAST,
      total_charge DESC NULLS LAST, drg_code DESC NULLS LAST, icn DESC NULLS LAST, tcn DESC NULLS LAST) = 1),
lines_then AS (
  SELECT e.month_end, l.* FROM month_ends e JOIN claim_line_history l ON CAST(l._ingested_at AS DATE) <= e.month_end
  QUALIFY row_number() OVER (
    PARTITION BY month_end, claim_id, line_num
    ORDER BY _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST,
      cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST, units DESC NULLS LAST,
      charge_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST,
      denial_code DESC NULLS LAST,
      modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) = 1),
open_then AS (
  SELECT l.month_end, h.payer_id, l.charge_amount, l.month_end - CAST(h.service_from AS DATE) AS age
  FROM lines_then l JOIN headers_then h ON h.month_end = l.month_end AND h.claim_id = l.claim_id
  WHERE l.paid_amount IS NULL AND h.claim_status IS DISTINCT FROM 'Voided' AND NOT EXISTS (
    SELECT 1 FROM remits r WHERE r.claim_id = l.claim_id AND r.line_num = l.line_num AND CAST(r._ingested_at AS DATE) <= l.month_end))
SELECT month_end, payer_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 120 THEN '91-120' ELSE 'over 120' END AS age_bucket,
       count(*) AS open_lines, CAST(sum(coalesce(charge_amount, 0)) AS DECIMAL(38,2)) AS open_amount
FROM open_then GROUP BY ALL
