SELECT latest_denial_code_final, count(*) AS lines, CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed
FROM claim_line_fact WHERE latest_denial_code_final IS NOT NULL GROUP BY 1 ORDER BY lines DESC, latest_denial_code_final ASC LIMIT 20
