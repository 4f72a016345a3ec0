SELECT v.claim_id, v.claim_header_sk, v.updated_at, v._ingested_at,
       max(w.updated_at) AS newest_loaded_updated_at
FROM claim_header_history v JOIN claim_header_history w
  ON w.claim_id = v.claim_id AND w._ingested_at < v._ingested_at AND w.updated_at > v.updated_at
WHERE v.claim_id IS NOT NULL AND v.updated_at IS NOT NULL
GROUP BY v.claim_id, v.claim_header_sk, v.updated_at, v._ingested_at
