SELECT 'elig' AS src, count(*) AS row_count FROM eligibility
UNION ALL SELECT 'hdr', count(*) FROM claim_headers
UNION ALL SELECT 'line', count(*) FROM claim_lines
UNION ALL SELECT 'remt', count(*) FROM remits
