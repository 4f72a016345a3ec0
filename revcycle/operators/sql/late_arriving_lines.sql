WITH l AS (SELECT claim_id, line_num, min(_ingested_at) AS line_first_loaded FROM claim_lines
           WHERE claim_id IS NOT NULL GROUP BY 1, 2),
h AS (SELECT claim_id, min(_ingested_at) AS header_first_loaded FROM claim_headers WHERE claim_id IS NOT NULL GROUP BY 1)
SELECT l.claim_id, l.line_num, l.line_first_loaded, h.header_first_loaded, h.header_first_loaded IS NOT NULL AS has_header
FROM l LEFT JOIN h ON h.claim_id = l.claim_id
WHERE h.header_first_loaded IS NULL OR h.header_first_loaded > l.line_first_loaded
