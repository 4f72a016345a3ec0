SELECT service_month, total_billed, total_paid, CAST(CASE WHEN (total_billed) = 0 OR (total_billed) IS NULL OR (total_paid) IS NULL THEN NULL ELSE CAST(sign(CAST((total_paid) * 100 AS HUGEINT)) * sign(CAST((total_billed) * 100 AS HUGEINT)) * ((abs(CAST((total_paid) * 100 AS HUGEINT)) * 20000 + abs(CAST((total_billed) * 100 AS HUGEINT))) // (2 * abs(CAST((total_billed) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS paid_to_billed_pct, claim_lines FROM (
  SELECT CAST(date_trunc('month', service_from) AS TIMESTAMP) AS service_month, CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed,
         CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid, count(*) AS claim_lines
  FROM claim_line_fact GROUP BY 1) ORDER BY service_month ASC NULLS LAST
