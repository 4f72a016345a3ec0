WITH c AS (
  SELECT 'claims_header' AS dataset, (SELECT count(*) FROM claim_headers) AS raw_count,
         (SELECT count(*) FROM claim_header_history) AS int_count, (SELECT count(*) FROM latest_claim_headers) AS enriched_count
  UNION ALL SELECT 'claims_line', (SELECT count(*) FROM claim_lines), (SELECT count(*) FROM claim_line_history),
         (SELECT count(*) FROM enrich_claim_lines)
  UNION ALL SELECT 'eligibility', (SELECT count(*) FROM eligibility), (SELECT count(*) FROM eligibility_history),
         (SELECT count(*) FROM latest_eligibility)
  UNION ALL SELECT 'remits', (SELECT count(*) FROM remits), (SELECT count(*) FROM remit_history),
         (SELECT count(*) FROM latest_remits))
SELECT dataset, raw_count, int_count, enriched_count, raw_count - int_count AS raw_vs_int_diff,
       int_count - enriched_count AS int_vs_enriched_diff FROM c ORDER BY dataset
