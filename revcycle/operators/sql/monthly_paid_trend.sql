SELECT count(*) AS months,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM (SELECT CAST(date_diff('month', DATE '2022-01-01', CAST(date_trunc('month', service_from) AS DATE)) AS DOUBLE) AS x,
             CAST(sum(paid_amount_final) AS DOUBLE) AS y
      FROM claim_line_fact WHERE service_from IS NOT NULL GROUP BY date_trunc('month', service_from)
      HAVING sum(paid_amount_final) IS NOT NULL)
