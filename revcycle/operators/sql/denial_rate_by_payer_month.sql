SELECT payer_id, service_month, denied_lines, total_lines, CAST(CASE WHEN (total_lines) = 0 OR (total_lines) IS NULL OR (denied_lines) IS NULL THEN NULL ELSE CAST(((denied_lines) * 20000 + (total_lines)) // (2 * (total_lines)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS denial_rate_pct FROM (
  SELECT payer_id, CAST(date_trunc('month', service_from) AS TIMESTAMP) AS service_month, count(*) FILTER (WHERE claim_status = 'Denied') AS denied_lines, count(*) AS total_lines
  FROM claim_line_fact GROUP BY 1, 2) ORDER BY payer_id ASC NULLS FIRST, service_month ASC NULLS FIRST
