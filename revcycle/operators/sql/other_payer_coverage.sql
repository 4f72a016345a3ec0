WITH periods AS (
  SELECT * FROM eligibility WHERE member_id IS NOT NULL AND payer_id IS NOT NULL AND coverage_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY member_id, payer_id, plan_id, coverage_start
    ORDER BY _ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, coverage_end DESC NULLS FIRST) = 1),
covering AS (
  SELECT DISTINCT f.claim_id, f.line_num, p.payer_id AS covering_payer_id
  FROM claim_line_fact f JOIN periods p ON p.member_id = f.member_id AND p.coverage_start <= CAST(f.service_from AS DATE)
    AND (p.coverage_end IS NULL OR CAST(f.service_from AS DATE) <= p.coverage_end))
SELECT f.claim_id, f.line_num, c.covering_payer_id, f.member_id, f.payer_id, CAST(f.service_from AS DATE) AS service_date,
       f.billed_amount, f.paid_amount_final
FROM claim_line_fact f JOIN covering c ON c.claim_id = f.claim_id AND c.line_num IS NOT DISTINCT FROM f.line_num
WHERE f.claim_status IS DISTINCT FROM 'Voided' AND NOT EXISTS (
  SELECT 1 FROM covering o WHERE o.claim_id = f.claim_id AND o.line_num IS NOT DISTINCT FROM f.line_num AND o.covering_payer_id = f.payer_id)
