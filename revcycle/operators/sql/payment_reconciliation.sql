WITH r AS (
  SELECT * FROM remits WHERE payment_id IS NOT NULL AND remit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY remit_id ORDER BY _ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
    claim_id DESC NULLS LAST, line_num DESC NULLS LAST, paid_amount DESC NULLS LAST, denial_code DESC NULLS LAST,
    adj_amount DESC NULLS LAST, remit_dt DESC NULLS LAST, group_code DESC NULLS LAST, remark_code DESC NULLS LAST,
    reason_description DESC NULLS LAST, allowed_amount DESC NULLS LAST, billed_amount DESC NULLS LAST,
    payment_id DESC NULLS LAST, payment_method DESC NULLS LAST, payment_dt DESC NULLS LAST,
    payer_claim_control_number DESC NULLS LAST, trace_number DESC NULLS LAST) = 1)
SELECT payment_id, min(payment_dt) AS payment_dt_min, max(payment_dt) AS payment_dt_max,
       count(DISTINCT remit_id) AS remits,
       count(DISTINCT CASE WHEN claim_id IS NOT NULL AND line_num IS NOT NULL THEN (claim_id, line_num) END) AS lines,
       CAST(sum(coalesce(paid_amount, 0)) AS DECIMAL(38,2)) AS total_paid
FROM r GROUP BY payment_id
