WITH prev AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id, line_num, paid_amount, charge_amount, _ingested_at
      ORDER BY source_filename DESC NULLS LAST, cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST,
      units DESC NULLS LAST, allowed_amount DESC NULLS LAST, denial_code DESC NULLS LAST,
      modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) AS v
    FROM staged_claim_lines WHERE _ingested_at < TIMESTAMP '2024-01-01') WHERE v = 1
  QUALIFY row_number() OVER (PARTITION BY claim_id, line_num ORDER BY _ingested_at DESC NULLS LAST,
      source_filename DESC NULLS LAST, cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST, units DESC NULLS LAST,
      charge_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST,
      denial_code DESC NULLS LAST, modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) = 1),
batch AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id, line_num, paid_amount, charge_amount, _ingested_at
      ORDER BY source_filename DESC NULLS LAST, cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST,
      units DESC NULLS LAST, allowed_amount DESC NULLS LAST, denial_code DESC NULLS LAST,
      modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) AS v
    FROM staged_claim_lines WHERE _ingested_at >= TIMESTAMP '2024-01-01') WHERE v = 1
  QUALIFY row_number() OVER (PARTITION BY claim_id, line_num ORDER BY _ingested_at DESC NULLS LAST,
      source_filename DESC NULLS LAST, cpt_code DESC NULLS LAST, icd_code DESC NULLS LAST, units DESC NULLS LAST,
      charge_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST,
      denial_code DESC NULLS LAST, modifier1 DESC NULLS LAST, modifier2 DESC NULLS LAST, modifier3 DESC NULLS LAST,
      modifier4 DESC NULLS LAST, revenue_code DESC NULLS LAST, pos_code DESC NULLS LAST,
      rendering_npi DESC NULLS LAST, service_from DESC NULLS LAST, service_to DESC NULLS LAST) = 1)
SELECT claim_id, line_num, cpt_code, units, charge_amount, allowed_amount, paid_amount, source_filename, _ingested_at
FROM prev p WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.claim_id = p.claim_id AND b.line_num = p.line_num)
UNION ALL
SELECT claim_id, line_num, cpt_code, units, charge_amount, allowed_amount, paid_amount, source_filename, _ingested_at
FROM batch
