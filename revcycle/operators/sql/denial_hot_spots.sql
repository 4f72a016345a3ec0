WITH lines AS (
  SELECT payer_id, provider_id, cpt_code, icd_code,
         CAST(coalesce(claim_status = 'Denied', FALSE) OR latest_denial_code_final IS NOT NULL AS INTEGER) AS denied
  FROM claim_line_fact),
totals AS (SELECT count(*) AS n, sum(denied) AS d FROM lines),
spots AS (
  SELECT payer_id, provider_id, cpt_code, icd_code, count(*) AS lines, CAST(sum(denied) AS BIGINT) AS denied_lines FROM lines
  GROUP BY CUBE (payer_id, provider_id, cpt_code, icd_code)
  HAVING grouping(payer_id, provider_id, cpt_code, icd_code) < 15
    AND (grouping(payer_id) = 1 OR payer_id IS NOT NULL) AND (grouping(provider_id) = 1 OR provider_id IS NOT NULL)
    AND (grouping(cpt_code) = 1 OR cpt_code IS NOT NULL) AND (grouping(icd_code) = 1 OR icd_code IS NOT NULL))
SELECT payer_id, provider_id, cpt_code, icd_code, lines, denied_lines,
       CAST(denied_lines * n - lines * d AS DOUBLE) / n AS excess_denied
FROM spots, totals WHERE denied_lines * n > lines * d
ORDER BY denied_lines * n - lines * d DESC, payer_id NULLS FIRST, provider_id NULLS FIRST, cpt_code NULLS FIRST, icd_code NULLS FIRST
LIMIT 100
