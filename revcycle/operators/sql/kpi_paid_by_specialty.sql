SELECT provider_specialty, CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid, count(*) AS claim_lines
FROM claim_line_fact GROUP BY provider_specialty ORDER BY total_paid DESC NULLS FIRST, provider_specialty ASC NULLS FIRST
