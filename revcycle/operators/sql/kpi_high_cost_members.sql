SELECT member_id, CAST(sum(paid_amount_final) AS DECIMAL(38,2)) AS total_paid,
  count(DISTINCT claim_id) AS claims_count, count(*) AS claim_lines
FROM claim_line_fact GROUP BY member_id ORDER BY total_paid DESC NULLS FIRST, member_id ASC NULLS FIRST LIMIT 20
