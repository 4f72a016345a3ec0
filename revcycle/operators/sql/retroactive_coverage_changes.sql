WITH usable AS (
  SELECT * FROM eligibility WHERE member_id IS NOT NULL AND payer_id IS NOT NULL AND coverage_start IS NOT NULL),
served AS (
  SELECT *, CAST(service_from AS DATE) AS service_date FROM claim_line_fact
  WHERE member_id IS NOT NULL AND payer_id IS NOT NULL AND service_from IS NOT NULL),
known AS (
  SELECT DISTINCT service_date, moment, latest
  FROM (SELECT DISTINCT service_date FROM served), LATERAL (VALUES (CAST(service_date + 1 AS TIMESTAMP), false), (TIMESTAMP '9999-12-31', true)) v(moment, latest)),
answers AS (
  SELECT DISTINCT k.service_date, k.latest, p.member_id, p.payer_id
  FROM known k, LATERAL (
    SELECT member_id, payer_id, coverage_start, coverage_end FROM usable WHERE _ingested_at < k.moment
    QUALIFY row_number() OVER (PARTITION BY k.service_date, member_id, payer_id, plan_id, coverage_start
      ORDER BY _ingested_at DESC, source_file DESC, coverage_end DESC NULLS FIRST) = 1) p
  WHERE p.coverage_start <= k.service_date AND (p.coverage_end IS NULL OR k.service_date <= p.coverage_end)),
compared AS (
  SELECT s.*, n.member_id IS NOT NULL AS covered_now, t.member_id IS NOT NULL AS covered_then
  FROM served s
  LEFT JOIN answers n ON n.latest AND n.service_date = s.service_date AND n.member_id = s.member_id AND n.payer_id = s.payer_id
  LEFT JOIN answers t ON NOT t.latest AND t.service_date = s.service_date AND t.member_id = s.member_id AND t.payer_id = s.payer_id)
SELECT claim_id, line_num, member_id, payer_id, service_date, CASE WHEN covered_now THEN 'gained' ELSE 'lost' END AS change,
       claim_status, billed_amount, paid_amount_final
FROM compared WHERE covered_now <> covered_then
