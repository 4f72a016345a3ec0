SELECT CAST(CASE WHEN (total_lines) = 0 OR (total_lines) IS NULL OR (n) IS NULL THEN NULL ELSE CAST(((n) * 20000 + (total_lines)) // (2 * (total_lines)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS pct_eligibility_mismatch, n AS lines_no_eligibility_match, total_lines FROM (
  SELECT count(*) FILTER (WHERE e_sk IS NULL) AS n, count(*) AS total_lines FROM claim_line_fact)
