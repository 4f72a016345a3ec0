-- Enriched lines: latest line + latest header (inner) + one eligibility plan + remit totals + provider.
enrich_candidates AS (
  SELECT l.claim_id, l.line_num, h.member_id, h.payer_id, h.provider_id,
         p.npi AS provider_npi, p.taxonomy AS provider_taxonomy, p.specialty AS provider_specialty,
         l.cpt_code, l.icd_code, l.modifier1, l.modifier2, l.modifier3, l.modifier4, l.revenue_code,
         l.pos_code, l.rendering_npi, h.claim_type, h.claim_status, h.service_from, h.service_to,
         e.plan_id, e.product_type, e.coverage_start, e.coverage_end, l.units,
         l.charge_amount AS line_charge_amount, l.allowed_amount AS line_allowed, l.paid_amount AS line_paid,
         t.allowed_amount_sum, t.paid_amount_sum, t.adj_amount_sum, t.latest_denial_code, t.last_remit_dt,
         l.source_filename, l._ingested_at AS line_loaded, h._ingested_at AS header_loaded,
         e._ingested_at AS elig_loaded,
         row_number() OVER (
           PARTITION BY l.claim_id, l.line_num
           ORDER BY CASE WHEN CAST(h.service_from AS DATE) BETWEEN e.coverage_start AND e.coverage_end
                         THEN 1 ELSE 0 END DESC,
                    e._ingested_at DESC NULLS LAST, e.coverage_start DESC NULLS LAST, e.plan_id DESC NULLS LAST
         ) AS plan_rank
  FROM latest_claim_lines l
  JOIN latest_claim_headers h ON h.claim_id = l.claim_id
  LEFT JOIN latest_eligibility e ON e.member_id = h.member_id AND e.payer_id = h.payer_id
  LEFT JOIN remit_line_totals t ON t.claim_id = l.claim_id AND t.line_num = l.line_num
  LEFT JOIN providers p ON p.provider_id = h.provider_id
),
enrich_claim_lines AS (
  SELECT claim_id, line_num, member_id, payer_id, provider_id, provider_npi, provider_taxonomy,
         provider_specialty, cpt_code, icd_code, modifier1, modifier2, modifier3, modifier4, revenue_code,
         pos_code, rendering_npi, claim_type, claim_status, service_from, service_to, plan_id, product_type,
         coverage_start, coverage_end,
         CAST(CASE WHEN service_from >= CAST(coverage_start AS TIMESTAMP)
                    AND service_from <= CAST(coverage_end AS TIMESTAMP) THEN 1 ELSE 0 END AS INTEGER)
           AS in_coverage_at_service,
         units, line_charge_amount,
         CAST(coalesce(allowed_amount_sum, line_allowed) AS DECIMAL(38,2)) AS allowed_amount,
         CAST(coalesce(paid_amount_sum, line_paid) AS DECIMAL(38,2)) AS paid_amount,
         CAST(coalesce(adj_amount_sum, 0) AS DECIMAL(38,2)) AS adjustment_amount,
         latest_denial_code, last_remit_dt,
         CAST(CASE WHEN coalesce(allowed_amount_sum, line_allowed) IS NULL
                     OR coalesce(paid_amount_sum, line_paid) IS NULL THEN NULL
                   WHEN coalesce(allowed_amount_sum, line_allowed) - coalesce(paid_amount_sum, line_paid) < 0 THEN 0
                   ELSE coalesce(allowed_amount_sum, line_allowed) - coalesce(paid_amount_sum, line_paid)
              END AS DECIMAL(38,2)) AS patient_responsibility_est,
         CAST(CASE WHEN coalesce(paid_amount_sum, line_paid) = 0 AND latest_denial_code <> '' THEN 1 ELSE 0 END
              AS INTEGER) AS denial_flag,
         source_filename,
         greatest(coalesce(line_loaded, TIMESTAMP '1900-01-01'), coalesce(header_loaded, TIMESTAMP '1900-01-01'),
                  coalesce(elig_loaded, TIMESTAMP '1900-01-01')) AS _ingested_at_hwm
  FROM enrich_candidates
  WHERE plan_rank = 1
)
