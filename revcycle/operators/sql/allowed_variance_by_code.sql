SELECT cpt_code, count(*) AS lines, min(allowed_amount_final) AS min_allowed, max(allowed_amount_final) AS max_allowed,
  avg(CAST(allowed_amount_final AS DOUBLE)) AS mean_allowed, stddev_samp(CAST(allowed_amount_final AS DOUBLE)) AS stddev_allowed,
  quantile_cont(CAST(allowed_amount_final AS DOUBLE), 0.5) AS median_allowed
FROM claim_line_fact WHERE allowed_amount_final IS NOT NULL GROUP BY cpt_code
