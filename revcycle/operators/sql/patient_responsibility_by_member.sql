SELECT member_id, count(*) AS lines,
  CAST(sum(patient_responsibility_est) AS DECIMAL(38,2)) AS total_patient_responsibility,
  count(*) FILTER (WHERE patient_responsibility_est > 0) AS lines_with_balance,
  count(*) FILTER (WHERE patient_responsibility_est IS NULL) AS lines_unknown
FROM enrich_claim_lines GROUP BY member_id
