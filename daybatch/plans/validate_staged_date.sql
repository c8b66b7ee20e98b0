-- The gate's verdict for staged date 2025-09-05 (threshold 0.0).
WITH m AS (
    SELECT '2025-09-05' AS run_date, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls
    FROM staged_totals WHERE run_date = '2025-09-05'
)
SELECT run_date, CAST(rows AS BIGINT) AS rows, CASE WHEN rows > 0 THEN nulls * 1.0 / rows END AS null_rate,
       (CASE WHEN rows = 0 THEN 'zero_rows' WHEN nulls * 1.0 / rows > 0.0 THEN 'null_rate' END) IS NULL AS passed, CASE WHEN rows = 0 THEN 'zero_rows' WHEN nulls * 1.0 / rows > 0.0 THEN 'null_rate' END AS failed_check
FROM m
