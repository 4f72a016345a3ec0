SELECT member_id, plan_id, payer_id, coverage_start, coverage_end, source_file, _ingested_at
FROM eligibility
WHERE _ingested_at > coalesce((SELECT max(_ingested_at) FROM eligibility WHERE _ingested_at < TIMESTAMP '2024-01-01'),
                              TIMESTAMP '1900-01-01')
