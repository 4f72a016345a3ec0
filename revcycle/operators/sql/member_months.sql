SELECT CAST(m AS DATE) AS month, payer_id, product_type, count(DISTINCT member_id) AS member_months
FROM eligibility_history h,
     generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS g(m)
WHERE h.member_id IS NOT NULL AND h.payer_id IS NOT NULL AND h.coverage_start IS NOT NULL
  AND h.coverage_start <= CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AND h.coverage_end >= CAST(m AS DATE)
GROUP BY 1, 2, 3
