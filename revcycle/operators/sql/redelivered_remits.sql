WITH h AS (SELECT *, row_number() OVER (PARTITION BY remit_id ORDER BY _ingested_at ASC NULLS LAST,
    source_filename DESC NULLS LAST, claim_id DESC NULLS LAST, line_num DESC NULLS LAST, paid_amount DESC NULLS LAST,
    allowed_amount DESC NULLS LAST, adj_amount DESC NULLS LAST, denial_code DESC NULLS LAST, remit_dt DESC NULLS LAST,
    group_code DESC NULLS LAST, remark_code DESC NULLS LAST, reason_description DESC NULLS LAST,
    billed_amount DESC NULLS LAST, payment_id DESC NULLS LAST, payment_method DESC NULLS LAST,
    payment_dt DESC NULLS LAST, payer_claim_control_number DESC NULLS LAST, trace_number DESC NULLS LAST,
    remit_sk DESC NULLS LAST) AS pos
  FROM remit_history WHERE remit_id IS NOT NULL)
SELECT remit_id, count(*) AS deliveries, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       CAST(sum(coalesce(paid_amount, 0)) AS DECIMAL(38,2)) AS paid_total,
       CAST(sum(coalesce(paid_amount, 0)) - sum(CASE WHEN pos = 1 THEN coalesce(paid_amount, 0) END) AS DECIMAL(38,2)) AS excess_paid
FROM h GROUP BY remit_id HAVING count(*) > 1
