SELECT stage, count(*) AS lines, CAST(sum(billed_amount) AS DECIMAL(38,2)) AS total_billed,
  CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid FROM (
  SELECT *, CASE WHEN last_remit_dt_final IS NULL THEN 'billed' WHEN paid_amount_final > 0 THEN 'paid'
    WHEN claim_status = 'Denied' OR latest_denial_code_final IS NOT NULL THEN 'denied' ELSE 'adjudicated' END AS stage
  FROM claim_line_fact) GROUP BY stage
