SELECT member_id, payer_id, reach + 1 AS gap_start, coverage_start - 1 AS gap_end,
       CAST(date_diff('day', reach, coverage_start) - 1 AS INTEGER) AS gap_days
FROM (SELECT member_id, payer_id, coverage_start,
             max(coverage_end) OVER (PARTITION BY member_id, payer_id ORDER BY coverage_start, coverage_end
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM eligibility_history
      WHERE member_id IS NOT NULL AND payer_id IS NOT NULL AND coverage_start IS NOT NULL)
WHERE reach IS NOT NULL AND date_diff('day', reach, coverage_start) > 1
