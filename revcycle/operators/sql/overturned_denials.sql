WITH h AS (SELECT * FROM remit_history WHERE claim_id IS NOT NULL AND line_num IS NOT NULL AND remit_dt IS NOT NULL),
d AS (SELECT claim_id, line_num, min(remit_dt) AS denied_dt FROM h
      WHERE paid_amount = 0 AND denial_code IS NOT NULL GROUP BY 1, 2)
SELECT d.claim_id, d.line_num, d.denied_dt, min(h.remit_dt) AS paid_dt,
       CAST(date_diff('day', d.denied_dt, min(h.remit_dt)) AS INTEGER) AS days_to_overturn,
       CAST(sum(h.paid_amount) AS DECIMAL(38,2)) AS paid_after
FROM d JOIN h ON h.claim_id = d.claim_id AND h.line_num = d.line_num AND h.paid_amount > 0 AND h.remit_dt > d.denied_dt
GROUP BY d.claim_id, d.line_num, d.denied_dt
