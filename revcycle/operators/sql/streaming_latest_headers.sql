SELECT claim_id, member_id, payer_id, provider_id, claim_status, total_charge, service_from, updated_at,
       source_filename, _ingested_at
FROM latest_claim_headers
