-- Staged feeds: eligibility names and state trimmed of spaces and upper-cased; file column renamed.
stage_eligibility AS (
  SELECT member_id, upper(trim(first_name, ' ')) AS first_name, upper(trim(last_name, ' ')) AS last_name,
         dob, gender, plan_id, plan_name, payer_id, coverage_start, coverage_end, member_group_id,
         subscriber_id, product_type, metal_tier, address_zip, upper(trim(state, ' ')) AS state,
         source_file AS source_filename, _ingested_at
  FROM eligibility
),
staged_claim_headers AS (SELECT * RENAME (source_file AS source_filename) FROM claim_headers),
staged_claim_lines AS (SELECT * RENAME (source_file AS source_filename) FROM claim_lines),
staged_remits AS (SELECT * RENAME (source_file AS source_filename) FROM remits)
