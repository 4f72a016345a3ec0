SELECT 'line_without_header' AS check_name,
  (SELECT count(*) FROM latest_claim_lines l WHERE NOT EXISTS (SELECT 1 FROM latest_claim_headers h WHERE h.claim_id = l.claim_id)) AS orphans
UNION ALL SELECT 'header_without_line',
  (SELECT count(*) FROM latest_claim_headers h WHERE NOT EXISTS (SELECT 1 FROM latest_claim_lines l WHERE l.claim_id = h.claim_id))
UNION ALL SELECT 'remit_without_line',
  (SELECT count(*) FROM latest_remits r WHERE NOT EXISTS (SELECT 1 FROM latest_claim_lines l
     WHERE l.claim_id = r.claim_id AND l.line_num = r.line_num))
UNION ALL SELECT 'header_without_eligibility',
  (SELECT count(*) FROM latest_claim_headers h WHERE NOT EXISTS (SELECT 1 FROM eligibility e
     WHERE e.member_id = h.member_id AND e.payer_id = h.payer_id))
UNION ALL SELECT 'header_unknown_provider',
  (SELECT count(*) FROM latest_claim_headers h WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = h.provider_id))
UNION ALL SELECT 'header_unknown_payer',
  (SELECT count(*) FROM latest_claim_headers h WHERE NOT EXISTS (SELECT 1 FROM payers p WHERE p.payer_id = h.payer_id))
