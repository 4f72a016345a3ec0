-- Violation counts of the 45 declared data tests.
SELECT 'stage_eligibility' AS relation, 'not_null' AS check_name, 'source_filename' AS column_names, (SELECT count(*) FROM stage_eligibility WHERE source_filename IS NULL) AS violations
UNION ALL SELECT 'stage_eligibility' AS relation, 'not_null' AS check_name, '_ingested_at' AS column_names, (SELECT count(*) FROM stage_eligibility WHERE _ingested_at IS NULL) AS violations
UNION ALL SELECT 'staged_claim_headers' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM staged_claim_headers WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'staged_claim_headers' AS relation, 'not_null' AS check_name, 'source_filename' AS column_names, (SELECT count(*) FROM staged_claim_headers WHERE source_filename IS NULL) AS violations
UNION ALL SELECT 'staged_claim_headers' AS relation, 'not_null' AS check_name, '_ingested_at' AS column_names, (SELECT count(*) FROM staged_claim_headers WHERE _ingested_at IS NULL) AS violations
UNION ALL SELECT 'staged_claim_headers', 'unique', 'claim_id', (SELECT count(*) FROM (SELECT claim_id FROM staged_claim_headers WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1))
UNION ALL SELECT 'staged_claim_lines' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM staged_claim_lines WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'staged_claim_lines' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM staged_claim_lines WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'staged_claim_lines' AS relation, 'not_null' AS check_name, 'source_filename' AS column_names, (SELECT count(*) FROM staged_claim_lines WHERE source_filename IS NULL) AS violations
UNION ALL SELECT 'staged_remits' AS relation, 'not_null' AS check_name, 'remit_id' AS column_names, (SELECT count(*) FROM staged_remits WHERE remit_id IS NULL) AS violations
UNION ALL SELECT 'staged_remits' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM staged_remits WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'staged_remits' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM staged_remits WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'staged_remits' AS relation, 'not_null' AS check_name, 'source_filename' AS column_names, (SELECT count(*) FROM staged_remits WHERE source_filename IS NULL) AS violations
UNION ALL SELECT 'staged_remits', 'unique', 'remit_id', (SELECT count(*) FROM (SELECT remit_id FROM staged_remits WHERE remit_id IS NOT NULL GROUP BY remit_id HAVING count(*) > 1))
UNION ALL SELECT 'eligibility_history' AS relation, 'not_null' AS check_name, 'coverage_start' AS column_names, (SELECT count(*) FROM eligibility_history WHERE coverage_start IS NULL) AS violations
UNION ALL SELECT 'eligibility_history' AS relation, 'not_null' AS check_name, 'coverage_end' AS column_names, (SELECT count(*) FROM eligibility_history WHERE coverage_end IS NULL) AS violations
UNION ALL SELECT 'eligibility_history' AS relation, 'not_null' AS check_name, '_ingested_at' AS column_names, (SELECT count(*) FROM eligibility_history WHERE _ingested_at IS NULL) AS violations
UNION ALL SELECT 'latest_eligibility' AS relation, 'not_null' AS check_name, 'coverage_end' AS column_names, (SELECT count(*) FROM latest_eligibility WHERE coverage_end IS NULL) AS violations
UNION ALL SELECT 'latest_eligibility', 'unique_combination', 'member_id,payer_id,plan_id', (SELECT count(*) FROM (SELECT member_id, payer_id, plan_id FROM latest_eligibility GROUP BY member_id, payer_id, plan_id HAVING count(*) > 1))
UNION ALL SELECT 'claim_header_history' AS relation, 'not_null' AS check_name, 'claim_header_sk' AS column_names, (SELECT count(*) FROM claim_header_history WHERE claim_header_sk IS NULL) AS violations
UNION ALL SELECT 'claim_header_history' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM claim_header_history WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'claim_header_history', 'unique', 'claim_header_sk', (SELECT count(*) FROM (SELECT claim_header_sk FROM claim_header_history WHERE claim_header_sk IS NOT NULL GROUP BY claim_header_sk HAVING count(*) > 1))
UNION ALL SELECT 'latest_claim_headers' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM latest_claim_headers WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'latest_claim_headers', 'unique', 'claim_id', (SELECT count(*) FROM (SELECT claim_id FROM latest_claim_headers WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1))
UNION ALL SELECT 'claim_line_history' AS relation, 'not_null' AS check_name, 'claim_line_sk' AS column_names, (SELECT count(*) FROM claim_line_history WHERE claim_line_sk IS NULL) AS violations
UNION ALL SELECT 'claim_line_history' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM claim_line_history WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'claim_line_history' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM claim_line_history WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'claim_line_history', 'unique', 'claim_line_sk', (SELECT count(*) FROM (SELECT claim_line_sk FROM claim_line_history WHERE claim_line_sk IS NOT NULL GROUP BY claim_line_sk HAVING count(*) > 1))
UNION ALL SELECT 'latest_claim_lines' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM latest_claim_lines WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'latest_claim_lines' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM latest_claim_lines WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'remit_history' AS relation, 'not_null' AS check_name, 'remit_sk' AS column_names, (SELECT count(*) FROM remit_history WHERE remit_sk IS NULL) AS violations
UNION ALL SELECT 'remit_history' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM remit_history WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'remit_history' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM remit_history WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'remit_history', 'unique', 'remit_sk', (SELECT count(*) FROM (SELECT remit_sk FROM remit_history WHERE remit_sk IS NOT NULL GROUP BY remit_sk HAVING count(*) > 1))
UNION ALL SELECT 'latest_remits' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM latest_remits WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'latest_remits' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM latest_remits WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'remit_line_totals' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM remit_line_totals WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'remit_line_totals' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM remit_line_totals WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'claim_line_fact' AS relation, 'not_null' AS check_name, 'claim_id' AS column_names, (SELECT count(*) FROM claim_line_fact WHERE claim_id IS NULL) AS violations
UNION ALL SELECT 'claim_line_fact' AS relation, 'not_null' AS check_name, 'line_num' AS column_names, (SELECT count(*) FROM claim_line_fact WHERE line_num IS NULL) AS violations
UNION ALL SELECT 'claim_line_fact' AS relation, 'not_null' AS check_name, 'member_id' AS column_names, (SELECT count(*) FROM claim_line_fact WHERE member_id IS NULL) AS violations
UNION ALL SELECT 'claim_line_fact', 'unique_combination', 'claim_id,line_num', (SELECT count(*) FROM (SELECT claim_id, line_num FROM claim_line_fact GROUP BY claim_id, line_num HAVING count(*) > 1))
UNION ALL SELECT 'claim_line_fact', 'check_denied_without_code', '', (SELECT count(*) FROM claim_line_fact WHERE claim_status = 'Denied' AND latest_denial_code_final IS NULL)
UNION ALL SELECT 'claim_line_fact', 'check_coverage_flag', '', (SELECT count(*) FROM claim_line_fact WHERE in_coverage_at_service = 1 AND (CAST(service_from AS DATE) < coverage_start OR CAST(service_from AS DATE) > coalesce(coverage_end, DATE '2999-12-31')))
UNION ALL SELECT 'claim_line_fact', 'check_remit_alignment', '', (SELECT count(*) FROM claim_line_fact WHERE last_remit_dt_final IS NOT NULL AND allowed_amount_final IS NULL AND paid_amount_final IS NULL AND adjustment_amount_final IS NULL)
