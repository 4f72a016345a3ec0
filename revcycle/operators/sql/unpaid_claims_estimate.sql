WITH one_per_remit AS (
  SELECT * FROM remits WHERE remit_id IS NOT NULL AND remit_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY remit_id ORDER BY _ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
    claim_id DESC NULLS LAST, line_num DESC NULLS LAST, paid_amount DESC NULLS LAST, denial_code DESC NULLS LAST,
    adj_amount DESC NULLS LAST, remit_dt DESC NULLS LAST) = 1),
payments AS (
  SELECT datediff('month', DATE '2000-01-01', CAST(f.service_from AS DATE)) AS s,
         datediff('month', DATE '2000-01-01', p.remit_dt) AS r, coalesce(p.paid_amount, 0) AS paid
  FROM one_per_remit p JOIN claim_line_fact f ON f.claim_id = p.claim_id AND f.line_num = p.line_num
  WHERE f.service_from IS NOT NULL AND datediff('month', DATE '2000-01-01', CAST(f.service_from AS DATE)) <= 299),
months AS (SELECT s, sum(CASE WHEN r > 299 THEN paid ELSE 0 END) AS since FROM payments GROUP BY s),
c AS (
  SELECT m.s, k.k, (SELECT coalesce(sum(paid), 0) FROM payments p WHERE p.s = m.s AND r <= 299 AND greatest(r - p.s, 0) <= k.k) AS total
  FROM months m, range(0, 400) k(k) WHERE m.s + k.k <= 299),
f AS (
  SELECT a.k, CASE WHEN sum(a.total) = 0 THEN 1 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS growth
  FROM c a JOIN c b ON b.s = a.s AND b.k = a.k + 1 GROUP BY a.k),
now AS (SELECT s, total FROM c WHERE s + k = 299),
estimate AS (SELECT s, total, CAST(total AS DOUBLE) * coalesce((SELECT product(growth) FROM f WHERE k >= 299 - now.s), 1) AS final FROM now)
SELECT CAST(DATE '2000-01-01' + to_months(CAST(e.s AS INTEGER)) AS DATE) AS service_month, CAST(e.total AS DECIMAL(38,2)) AS paid_to_date,
       final AS estimated_total, final - CAST(e.total AS DOUBLE) AS estimated_unpaid, CAST(m.since AS DECIMAL(38,2)) AS paid_since
FROM estimate e JOIN months m ON m.s = e.s
