WITH a AS (
  SELECT claim_id, line_num, payer_id, CAST(date_trunc('month', service_from) AS DATE) AS service_month, coalesce(paid_amount_final, 0) AS paid
  FROM {fact where _ingested_at < TIMESTAMP '2024-07-01'}),
b AS (
  SELECT claim_id, line_num, payer_id, CAST(date_trunc('month', service_from) AS DATE) AS service_month, coalesce(paid_amount_final, 0) AS paid
  FROM {fact where _ingested_at < TIMESTAMP '2025-01-01'}),
parts AS (
  SELECT payer_id, service_month, paid AS paid_before, 0 AS from_new_lines, 0 AS from_changes, 0 AS from_moves, 0 AS paid_after FROM a
  UNION ALL SELECT payer_id, service_month, 0, 0, 0, 0, paid FROM b
  UNION ALL SELECT payer_id, service_month, 0, paid, 0, 0, 0 FROM b
    WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.claim_id = b.claim_id AND a.line_num IS NOT DISTINCT FROM b.line_num)
  UNION ALL SELECT b.payer_id, b.service_month, 0, 0, b.paid - a.paid, 0, 0
    FROM a JOIN b ON a.claim_id = b.claim_id AND a.line_num IS NOT DISTINCT FROM b.line_num
    WHERE a.payer_id IS NOT DISTINCT FROM b.payer_id AND a.service_month IS NOT DISTINCT FROM b.service_month
  UNION ALL SELECT unnest([a.payer_id, b.payer_id]), unnest([a.service_month, b.service_month]), 0, 0, 0, unnest([-a.paid, b.paid]), 0
    FROM a JOIN b ON a.claim_id = b.claim_id AND a.line_num IS NOT DISTINCT FROM b.line_num
    WHERE a.payer_id IS DISTINCT FROM b.payer_id OR a.service_month IS DISTINCT FROM b.service_month)
SELECT payer_id, service_month, sum(paid_before) AS paid_before, sum(from_new_lines) AS from_new_lines, sum(from_changes) AS from_changes,
       sum(from_moves) AS from_moves, sum(paid_after) AS paid_after
FROM parts GROUP BY payer_id, service_month
