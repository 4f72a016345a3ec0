-- Fact: claim-side amounts, final amounts from the latest remit, and the member version in force.
fact_candidates AS (
  SELECT x.claim_id, x.line_num, x.member_id, x.payer_id, x.provider_id, x.provider_npi, x.provider_taxonomy,
         x.provider_specialty, x.cpt_code, x.icd_code, x.modifier1, x.modifier2, x.modifier3, x.modifier4,
         x.revenue_code, x.pos_code, x.rendering_npi, x.claim_type, x.claim_status, x.service_from,
         x.service_to, x.units, x.line_charge_amount AS billed_amount,
         x.allowed_amount AS allowed_amount_claim, x.paid_amount AS paid_amount_claim,
         x.adjustment_amount AS adjustment_amount_claim, x.latest_denial_code AS latest_denial_code_claim,
         x.last_remit_dt AS last_remit_dt_claim, x.in_coverage_at_service, x.plan_id, x.product_type,
         x.coverage_start, x.coverage_end, x.source_filename, x._ingested_at_hwm,
         coalesce(r.allowed_amount, x.allowed_amount) AS allowed_amount_final,
         coalesce(r.paid_amount, x.paid_amount) AS paid_amount_final,
         coalesce(r.adj_amount, x.adjustment_amount) AS adjustment_amount_final,
         coalesce(r.denial_code, x.latest_denial_code) AS latest_denial_code_final,
         coalesce(r.remit_dt, x.last_remit_dt) AS last_remit_dt_final,
         d.e_sk,
         row_number() OVER (PARTITION BY x.claim_id, x.line_num ORDER BY d.scd_valid_from DESC NULLS LAST) AS dim_rank
  FROM enrich_claim_lines x
  LEFT JOIN latest_remits r ON r.claim_id = x.claim_id AND r.line_num = x.line_num
  LEFT JOIN member_dimension d
    ON d.member_id = x.member_id AND d.payer_id = x.payer_id AND d.plan_id = x.plan_id
   AND CAST(x.service_from AS DATE) BETWEEN d.cov_valid_from AND d.cov_valid_to
),
claim_line_fact AS (SELECT * EXCLUDE (dim_rank) FROM fact_candidates WHERE dim_rank = 1)
