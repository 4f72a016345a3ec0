SELECT provider_specialty, CAST(CASE WHEN (claim_lines) = 0 OR (claim_lines) IS NULL OR (denied) IS NULL THEN NULL ELSE CAST(((denied) * 20000 + (claim_lines)) // (2 * (claim_lines)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS denial_rate_pct, claim_lines FROM (
  SELECT provider_specialty, count(*) FILTER (WHERE claim_status = 'Denied') AS denied, count(*) AS claim_lines
  FROM claim_line_fact GROUP BY provider_specialty)
ORDER BY denial_rate_pct DESC NULLS FIRST, provider_specialty ASC NULLS FIRST
