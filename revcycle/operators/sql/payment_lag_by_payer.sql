SELECT payer_id, count(*) AS lines_remitted, avg(lag) AS avg_days, quantile_cont(lag, 0.5) AS p50_days,
  quantile_cont(lag, 0.9) AS p90_days
FROM (SELECT payer_id, date_diff('day', CAST(service_from AS DATE), last_remit_dt_final) AS lag FROM claim_line_fact WHERE service_from IS NOT NULL AND last_remit_dt_final IS NOT NULL)
GROUP BY payer_id
