SELECT f.claim_id, f.line_num, f.cpt_code, f.billed_amount, c.code_p99, c.code_lines
FROM claim_line_fact f JOIN (
  SELECT cpt_code, quantile_cont(CAST(billed_amount AS DOUBLE), 0.99) AS code_p99, count(*) AS code_lines
  FROM claim_line_fact WHERE cpt_code IS NOT NULL AND billed_amount IS NOT NULL GROUP BY cpt_code HAVING count(*) >= 100) c
  ON c.cpt_code = f.cpt_code
WHERE f.billed_amount IS NOT NULL AND CAST(f.billed_amount AS DOUBLE) > c.code_p99
