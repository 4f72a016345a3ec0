-- Version histories: one row per version tuple (NULLs equal), first-run build.
claim_header_history AS (
  SELECT h.*,
         CASE WHEN claim_id IS NULL THEN NULL ELSE md5(
           coalesce(claim_id, '') || coalesce(claim_status, '') || coalesce(CAST(total_charge AS VARCHAR), '')
           || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g'), '')) END AS claim_header_sk
  FROM staged_claim_headers h
  QUALIFY row_number() OVER (
    PARTITION BY claim_id, claim_status, total_charge, updated_at
    ORDER BY _ingested_at ASC NULLS LAST, source_filename DESC NULLS LAST,
      member_id DESC NULLS LAST, payer_id DESC NULLS LAST, provider_id DESC NULLS LAST,
      billing_npi DESC NULLS LAST, rendering_npi DESC NULLS LAST, taxonomy_code DESC NULLS LAST,
      tin DESC NULLS LAST, claim_type DESC NULLS LAST, service_from DESC NULLS LAST,
      service_to DESC NULLS LAST, place_of_service DESC NULLS LAST, facility_type_code DESC NULLS LAST,
      claim_frequency_code DESC NULLS LAST, claim_submit_date DESC NULLS LAST, drg_code DESC NULLS LAST,
      icn DESC NULLS LAST, tcn DESC NULLS LAST) = 1
),
claim_line_history AS (
  SELECT l.*,
         CASE WHEN claim_id IS NULL THEN NULL ELSE md5(
           coalesce(claim_id, '') || coalesce(CAST(line_num AS VARCHAR), '')
           || coalesce(CAST(paid_amount AS VARCHAR), '') || coalesce(CAST(charge_amount AS VARCHAR), '')
           || coalesce(strftime(_ingested_at, '%Y-%m-%d %H:%M:%S.%g'), '')) END AS claim_line_sk
  FROM staged_claim_lines l
  QUALIFY row_number() OVER (
    PARTITION BY claim_id, line_num, paid_amount, charge_amount, _ingested_at
    ORDER BY source_filename DESC NULLS LAST, cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST,
      units DESC NULLS LAST, allowed_amount DESC NULLS LAST, denial_code DESC NULLS LAST,
      modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) = 1
),
remit_history AS (
  SELECT remit_id, claim_id, line_num, paid_amount, allowed_amount, adj_amount, denial_code, remit_dt,
         group_code, remark_code, reason_description, billed_amount, payment_id, payment_method,
         payment_dt, payer_claim_control_number, trace_number, source_filename, _ingested_at,
         md5(coalesce(remit_id, '') || coalesce(claim_id, '') || coalesce(CAST(line_num AS VARCHAR), '')
             || coalesce(strftime(remit_dt, '%Y-%m-%d'), '') || coalesce(CAST(paid_amount AS VARCHAR), '')
             || coalesce(CAST(allowed_amount AS VARCHAR), '') || coalesce(CAST(adj_amount AS VARCHAR), '')
             || coalesce(strftime(_ingested_at, '%Y-%m-%d %H:%M:%S.%g'), '')) AS remit_sk
  FROM staged_remits
  QUALIFY row_number() OVER (
    PARTITION BY remit_id, claim_id, line_num, remit_dt, paid_amount, allowed_amount, adj_amount, _ingested_at
    ORDER BY source_filename DESC NULLS LAST, denial_code DESC NULLS LAST, group_code DESC NULLS LAST,
      remark_code DESC NULLS LAST, reason_description DESC NULLS LAST, billed_amount DESC NULLS LAST,
      payment_id DESC NULLS LAST, payment_method DESC NULLS LAST, payment_dt DESC NULLS LAST,
      payer_claim_control_number DESC NULLS LAST, trace_number DESC NULLS LAST) = 1
),
eligibility_history AS (
  SELECT member_id, payer_id, plan_id, plan_name, product_type, coverage_start,
         coalesce(coverage_end, DATE '9999-12-31') AS coverage_end,
         CAST(CASE WHEN coverage_start <= DATE '2025-07-01'
                    AND DATE '2025-07-01' <= coalesce(coverage_end, DATE '9999-12-31') THEN 1 ELSE 0 END AS INTEGER) AS is_active,
         member_group_id, subscriber_id, metal_tier, dob, gender, address_zip, state, source_filename, _ingested_at
  FROM stage_eligibility
  QUALIFY row_number() OVER (
    PARTITION BY member_id, payer_id, plan_id, coverage_start, source_filename
    ORDER BY _ingested_at DESC NULLS LAST, plan_name DESC NULLS LAST, product_type DESC NULLS LAST,
      coalesce(coverage_end, DATE '9999-12-31') DESC NULLS LAST, member_group_id DESC NULLS LAST,
      subscriber_id DESC NULLS LAST, metal_tier DESC NULLS LAST, dob DESC NULLS LAST, gender DESC NULLS LAST,
      address_zip DESC NULLS LAST, state DESC NULLS LAST) = 1
)
