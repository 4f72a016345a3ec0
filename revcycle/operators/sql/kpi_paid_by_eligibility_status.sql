SELECT CASE WHEN d.is_current THEN 'Active' ELSE 'Inactive' END AS eligibility_status,
  CAST(sum(f.paid_amount_final) AS DECIMAL(38,2)) AS total_paid, count(*) AS claim_lines
FROM claim_line_fact f JOIN member_dimension d ON f.e_sk = d.e_sk GROUP BY 1
