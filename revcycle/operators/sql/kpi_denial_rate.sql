SELECT CAST(CASE WHEN (total_lines) = 0 OR (total_lines) IS NULL OR (denied_lines) IS NULL THEN NULL ELSE CAST(((denied_lines) * 20000 + (total_lines)) // (2 * (total_lines)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS denial_rate_pct, denied_lines, total_lines FROM (
  SELECT count(*) FILTER (WHERE claim_status = 'Denied' OR latest_denial_code_final IS NOT NULL) AS denied_lines,
         count(*) AS total_lines FROM claim_line_fact)
