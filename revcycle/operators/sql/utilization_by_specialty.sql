SELECT provider_specialty, cpt_code, icd_code, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid FROM claim_line_fact GROUP BY 1, 2, 3
