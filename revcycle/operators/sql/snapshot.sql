-- Member snapshot: one winner per key and load date, a version opens when tracked values change.
snapshot_days AS (
  SELECT * EXCLUDE (first_name, last_name), CAST(_ingested_at AS DATE) AS load_day
  FROM stage_eligibility
  QUALIFY row_number() OVER (
    PARTITION BY member_id, payer_id, plan_id, CAST(_ingested_at AS DATE)
    ORDER BY _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST, coverage_start DESC NULLS LAST,
      dob DESC NULLS LAST, gender DESC NULLS LAST, plan_name DESC NULLS LAST, coverage_end DESC NULLS LAST,
      member_group_id DESC NULLS LAST, subscriber_id DESC NULLS LAST, product_type DESC NULLS LAST,
      metal_tier DESC NULLS LAST, address_zip DESC NULLS LAST, state DESC NULLS LAST) = 1
),
snapshot_runs AS (
  SELECT CAST(_ingested_at AS DATE) AS load_day, max(_ingested_at) AS run_at FROM eligibility GROUP BY 1
),
snapshot_marked AS (
  SELECT d.*, r.run_at,
    lag(ROW(plan_name, product_type, metal_tier, member_group_id, subscriber_id, coverage_start, coverage_end,
            address_zip, state, dob, gender)) OVER key_days AS prev_tracked,
    ROW(plan_name, product_type, metal_tier, member_group_id, subscriber_id, coverage_start, coverage_end,
        address_zip, state, dob, gender) AS tracked,
    row_number() OVER key_days AS day_pos
  FROM snapshot_days d JOIN snapshot_runs r USING (load_day)
  WINDOW key_days AS (PARTITION BY member_id, payer_id, plan_id ORDER BY load_day)
),
eligibility_snapshot AS (
  SELECT md5(coalesce(member_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(payer_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(plan_id, '_dbt_utils_surrogate_key_null_')) AS e_sk,
         member_id, payer_id, plan_id, plan_name, product_type, metal_tier, member_group_id, subscriber_id,
         coverage_start, coverage_end, dob, gender, address_zip, state, source_filename, _ingested_at,
         run_at AS valid_from,
         lead(run_at) OVER (PARTITION BY member_id, payer_id, plan_id ORDER BY load_day) AS valid_to
  FROM snapshot_marked
  WHERE day_pos = 1 OR tracked IS DISTINCT FROM prev_tracked
),
member_dimension AS (
  SELECT md5(coalesce(member_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(payer_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(plan_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS e_sk,
         member_id, payer_id, plan_id, plan_name, product_type, metal_tier, member_group_id, subscriber_id,
         dob, gender, address_zip, state, valid_from AS scd_valid_from,
         coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS scd_valid_to, valid_to IS NULL AS is_current,
         coverage_start AS cov_valid_from, coalesce(coverage_end, DATE '9999-12-31') AS cov_valid_to,
         source_filename, _ingested_at
  FROM eligibility_snapshot
)
