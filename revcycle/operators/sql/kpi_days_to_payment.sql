SELECT avg(lag) AS avg_days_to_payment, quantile_cont(lag, 0.5) AS p50_days_to_payment,
  quantile_cont(lag, 0.9) AS p90_days_to_payment
FROM (SELECT date_diff('day', CAST(service_from AS DATE), last_remit_dt_final) AS lag FROM claim_line_fact WHERE service_from IS NOT NULL AND last_remit_dt_final IS NOT NULL)
