SELECT mismatch_reason, count(*) AS lines FROM (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM member_dimension d WHERE d.member_id = f.member_id AND d.payer_id = f.payer_id
                 AND d.plan_id = f.plan_id AND d.cov_valid_from > CAST(f.service_from AS DATE)) THEN 'service_before_coverage'
    WHEN EXISTS (SELECT 1 FROM member_dimension d WHERE d.member_id = f.member_id AND d.payer_id = f.payer_id
                 AND d.plan_id = f.plan_id AND d.cov_valid_to < CAST(f.service_from AS DATE)) THEN 'service_after_coverage'
    ELSE 'no_matching_keys' END AS mismatch_reason
  FROM claim_line_fact f WHERE f.e_sk IS NULL)
GROUP BY mismatch_reason ORDER BY lines DESC, mismatch_reason ASC
