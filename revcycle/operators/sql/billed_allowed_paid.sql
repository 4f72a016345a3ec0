SELECT payer_id, total_billed, total_allowed, total_paid,
  CAST(CASE WHEN (total_billed) = 0 OR (total_billed) IS NULL OR (total_allowed) IS NULL THEN NULL ELSE CAST(sign(CAST((total_allowed) * 100 AS HUGEINT)) * sign(CAST((total_billed) * 100 AS HUGEINT)) * ((abs(CAST((total_allowed) * 100 AS HUGEINT)) * 20000 + abs(CAST((total_billed) * 100 AS HUGEINT))) // (2 * abs(CAST((total_billed) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS allowed_to_billed_pct, CAST(CASE WHEN (total_allowed) = 0 OR (total_allowed) IS NULL OR (total_paid) IS NULL THEN NULL ELSE CAST(sign(CAST((total_paid) * 100 AS HUGEINT)) * sign(CAST((total_allowed) * 100 AS HUGEINT)) * ((abs(CAST((total_paid) * 100 AS HUGEINT)) * 20000 + abs(CAST((total_allowed) * 100 AS HUGEINT))) // (2 * abs(CAST((total_allowed) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS paid_to_allowed_pct FROM (
  SELECT payer_id, CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed,
         CAST(sum(allowed_amount_final) AS DECIMAL(38,2)) AS total_allowed, CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid
  FROM claim_line_fact GROUP BY payer_id) ORDER BY payer_id ASC NULLS FIRST
