-- Latest row per business key from the histories.
latest_claim_headers AS (
  SELECT * EXCLUDE (claim_header_sk) FROM claim_header_history
  QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST,
      member_id DESC NULLS LAST, payer_id DESC NULLS LAST, provider_id DESC NULLS LAST,
      billing_npi DESC NULLS LAST, rendering_npi DESC NULLS LAST, taxonomy_code DESC NULLS LAST,
      tin DESC NULLS LAST, claim_type DESC NULLS LAST, service_from DESC NULLS LAST,
      service_to DESC NULLS LAST, place_of_service DESC NULLS LAST, facility_type_code DESC NULLS LAST,
      claim_frequency_code DESC NULLS LAST, claim_submit_date DESC NULLS LAST, claim_status DESC NULLS LAST,
      total_charge DESC NULLS LAST, drg_code DESC NULLS LAST, icn DESC NULLS LAST, tcn DESC NULLS LAST) = 1
),
latest_claim_lines AS (
  SELECT * EXCLUDE (claim_line_sk) FROM claim_line_history
  QUALIFY row_number() OVER (
    PARTITION BY claim_id, line_num
    ORDER BY _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST,
      cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST, units DESC NULLS LAST,
      charge_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST,
      denial_code DESC NULLS LAST,
      modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) = 1
),
remit_order AS (
  SELECT *, row_number() OVER (
    PARTITION BY claim_id, line_num
    ORDER BY remit_dt DESC NULLS LAST, _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST,
      remit_id DESC NULLS LAST, paid_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST,
      adj_amount DESC NULLS LAST, denial_code DESC NULLS LAST, group_code DESC NULLS LAST,
      remark_code DESC NULLS LAST, reason_description DESC NULLS LAST, billed_amount DESC NULLS LAST,
      payment_id DESC NULLS LAST, payment_method DESC NULLS LAST, payment_dt DESC NULLS LAST,
      payer_claim_control_number DESC NULLS LAST, trace_number DESC NULLS LAST) AS remit_rank
  FROM remit_history
),
latest_remits AS (SELECT * EXCLUDE (remit_sk, remit_rank) FROM remit_order WHERE remit_rank = 1),
latest_eligibility AS (
  SELECT * FROM eligibility_history
  QUALIFY row_number() OVER (
    PARTITION BY member_id, payer_id, plan_id
    ORDER BY _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST, coverage_start DESC NULLS LAST,
      plan_name DESC NULLS LAST, product_type DESC NULLS LAST, coverage_end DESC NULLS LAST,
      is_active DESC NULLS LAST, member_group_id DESC NULLS LAST, subscriber_id DESC NULLS LAST,
      metal_tier DESC NULLS LAST, dob DESC NULLS LAST, gender DESC NULLS LAST, address_zip DESC NULLS LAST,
      state DESC NULLS LAST) = 1
)
