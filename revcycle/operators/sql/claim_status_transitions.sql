SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claims FROM (
  SELECT claim_id, claim_status AS to_status,
         lag(claim_status) OVER w AS from_status, row_number() OVER w AS pos
  FROM claim_header_history WHERE claim_id IS NOT NULL
  WINDOW w AS (PARTITION BY claim_id ORDER BY updated_at ASC NULLS LAST, _ingested_at ASC NULLS LAST,
               claim_header_sk ASC NULLS LAST))
WHERE pos > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
