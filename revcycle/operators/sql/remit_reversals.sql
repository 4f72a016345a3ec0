SELECT claim_id, line_num, count(*) FILTER (WHERE paid_amount < 0) AS reversals,
       CAST(sum(paid_amount) FILTER (WHERE paid_amount < 0) AS DECIMAL(38,2)) AS reversed_amount,
       CAST(sum(coalesce(paid_amount, 0)) AS DECIMAL(38,2)) AS net_paid, max(remit_dt) AS last_remit_dt
FROM remit_history WHERE claim_id IS NOT NULL AND line_num IS NOT NULL
GROUP BY claim_id, line_num HAVING count(*) FILTER (WHERE paid_amount < 0) > 0
