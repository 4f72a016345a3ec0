SELECT payer_id, total_billed, total_paid, CAST(CASE WHEN (total_billed) = 0 OR (total_billed) IS NULL OR (total_paid) IS NULL THEN NULL ELSE CAST(sign(CAST((total_paid) * 100 AS HUGEINT)) * sign(CAST((total_billed) * 100 AS HUGEINT)) * ((abs(CAST((total_paid) * 100 AS HUGEINT)) * 20000 + abs(CAST((total_billed) * 100 AS HUGEINT))) // (2 * abs(CAST((total_billed) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS paid_to_billed_pct,
  CAST(CASE WHEN (claim_lines) = 0 OR (claim_lines) IS NULL OR (denied) IS NULL THEN NULL ELSE CAST(((denied) * 20000 + (claim_lines)) // (2 * (claim_lines)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS denial_rate_pct, claim_lines FROM (
  SELECT payer_id, CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed, CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid,
         count(*) FILTER (WHERE claim_status = 'Denied') AS denied, count(*) AS claim_lines
  FROM claim_line_fact GROUP BY payer_id)
ORDER BY denial_rate_pct DESC NULLS FIRST, payer_id ASC NULLS FIRST
