SELECT s.provider_id, p.specialty AS provider_specialty, claims, lines, total_billed, total_paid,
  CAST(CASE WHEN (lines) = 0 OR (lines) IS NULL OR (denied) IS NULL THEN NULL ELSE CAST(((denied) * 20000 + (lines)) // (2 * (lines)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS denial_rate_pct, avg_days_to_payment FROM (
  SELECT provider_id, count(DISTINCT claim_id) AS claims, count(*) AS lines,
         CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed, CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid,
         count(*) FILTER (WHERE claim_status = 'Denied') AS denied,
         avg(date_diff('day', CAST(service_from AS DATE), last_remit_dt_final)) AS avg_days_to_payment
  FROM claim_line_fact GROUP BY provider_id) s LEFT JOIN providers p ON p.provider_id = s.provider_id
