WITH mm AS (SELECT CAST(m AS DATE) AS month, payer_id, product_type, count(DISTINCT member_id) AS member_months
FROM eligibility_history h,
     generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS g(m)
WHERE h.member_id IS NOT NULL AND h.payer_id IS NOT NULL AND h.coverage_start IS NOT NULL
  AND h.coverage_start <= CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AND h.coverage_end >= CAST(m AS DATE)
GROUP BY 1, 2, 3),
spend AS (SELECT CAST(date_trunc('month', service_from) AS DATE) AS month, payer_id, product_type,
                 CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS paid
          FROM claim_line_fact WHERE service_from IS NOT NULL AND payer_id IS NOT NULL AND product_type IS NOT NULL
          GROUP BY 1, 2, 3)
SELECT mm.month, mm.payer_id, mm.product_type, mm.member_months,
       CAST(coalesce(s.paid, 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(CAST(sign(CAST(coalesce(s.paid, 0) * 100 AS HUGEINT))
            * ((abs(CAST(coalesce(s.paid, 0) * 100 AS HUGEINT)) * 200 + CAST(mm.member_months * 100 AS HUGEINT))
               // (2 * CAST(mm.member_months * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS pmpm
FROM mm LEFT JOIN spend s ON s.month = mm.month AND s.payer_id = mm.payer_id AND s.product_type = mm.product_type
