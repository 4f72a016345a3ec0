SELECT claim_id, member_id, payer_id, claim_status, total_charge, updated_at, source_filename, _ingested_at
FROM claim_header_history WHERE _ingested_at <= TIMESTAMP '2024-01-01 00:00:00'
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY updated_at DESC NULLS FIRST, _ingested_at DESC NULLS LAST, source_filename DESC NULLS LAST,
      member_id DESC NULLS LAST, payer_id DESC NULLS LAST, provider_id DESC NULLS LAST,
      billing_npi DESC NULLS LAST, rendering_npi DESC NULLS LAST, taxonomy_code DESC NULLS LAST,
      tin DESC NULLS LAST, claim_type DESC NULLS LAST, service_from DESC NULLS LAST,
      service_to DESC NULLS LAST, place_of_service DESC NULLS LAST, facility_type_code DESC NULLS LAST,
      claim_frequency_code DESC NULLS LAST, claim_submit_date DESC NULLS LAST, claim_status DESC NULLS LAST,
      total_charge DESC NULLS LAST, drg_code DESC NULLS LAST, icn DESC NULLS LAST, tcn DESC NULLS LAST) = 1
