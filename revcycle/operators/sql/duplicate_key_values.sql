-- Repeated values behind the unique and unique-combination tests.
SELECT 'staged_claim_headers' AS relation, 'claim_id' AS column_names, CAST(claim_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM staged_claim_headers WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
UNION ALL SELECT 'staged_remits' AS relation, 'remit_id' AS column_names, CAST(remit_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM staged_remits WHERE remit_id IS NOT NULL GROUP BY remit_id HAVING count(*) > 1
UNION ALL SELECT 'latest_eligibility', 'member_id,payer_id,plan_id', coalesce(CAST(member_id AS VARCHAR), '<null>') || '|' || coalesce(CAST(payer_id AS VARCHAR), '<null>') || '|' || coalesce(CAST(plan_id AS VARCHAR), '<null>'), count(*) FROM latest_eligibility GROUP BY member_id, payer_id, plan_id HAVING count(*) > 1
UNION ALL SELECT 'claim_header_history' AS relation, 'claim_header_sk' AS column_names, CAST(claim_header_sk AS VARCHAR) AS key_value, count(*) AS occurrences FROM claim_header_history WHERE claim_header_sk IS NOT NULL GROUP BY claim_header_sk HAVING count(*) > 1
UNION ALL SELECT 'latest_claim_headers' AS relation, 'claim_id' AS column_names, CAST(claim_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM latest_claim_headers WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
UNION ALL SELECT 'claim_line_history' AS relation, 'claim_line_sk' AS column_names, CAST(claim_line_sk AS VARCHAR) AS key_value, count(*) AS occurrences FROM claim_line_history WHERE claim_line_sk IS NOT NULL GROUP BY claim_line_sk HAVING count(*) > 1
UNION ALL SELECT 'remit_history' AS relation, 'remit_sk' AS column_names, CAST(remit_sk AS VARCHAR) AS key_value, count(*) AS occurrences FROM remit_history WHERE remit_sk IS NOT NULL GROUP BY remit_sk HAVING count(*) > 1
UNION ALL SELECT 'claim_line_fact', 'claim_id,line_num', coalesce(CAST(claim_id AS VARCHAR), '<null>') || '|' || coalesce(CAST(line_num AS VARCHAR), '<null>'), count(*) FROM claim_line_fact GROUP BY claim_id, line_num HAVING count(*) > 1
