-- Per-line remit rollup over every stored version; the code comes from the latest-ranked remit.
remit_line_totals AS (
  SELECT claim_id, line_num, max(remit_dt) AS last_remit_dt,
         CAST(sum(coalesce(allowed_amount, 0)) AS DECIMAL(38,2)) AS allowed_amount_sum,
         CAST(sum(coalesce(paid_amount, 0)) AS DECIMAL(38,2)) AS paid_amount_sum,
         CAST(sum(coalesce(adj_amount, 0)) AS DECIMAL(38,2)) AS adj_amount_sum,
         max(CASE WHEN remit_rank = 1 THEN denial_code END) AS latest_denial_code,
         max(_ingested_at) AS last_ingested_at
  FROM remit_order
  GROUP BY claim_id, line_num
)
