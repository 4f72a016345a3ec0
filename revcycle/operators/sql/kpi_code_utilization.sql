SELECT cpt_code, icd_code, count(*) AS line_count, CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid
FROM claim_line_fact GROUP BY cpt_code, icd_code
ORDER BY total_paid DESC NULLS FIRST, cpt_code ASC NULLS FIRST, icd_code ASC NULLS FIRST LIMIT 20
