SELECT payer_id, plan_id, product_type, count(DISTINCT member_id) AS active_members FROM member_dimension
WHERE is_current AND cov_valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' <= cov_valid_to AND member_id IS NOT NULL
GROUP BY 1, 2, 3
