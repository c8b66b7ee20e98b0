-- The gate's verdict per staged date (threshold 0.05).
WITH m AS (SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls FROM staged_totals GROUP BY run_date)
SELECT run_date, CAST(rows AS BIGINT) AS rows, nulls * 1.0 / rows AS null_rate,
       (CASE WHEN rows = 0 THEN 'zero_rows' WHEN nulls * 1.0 / rows > 0.05 THEN 'null_rate' END) IS NULL AS passed, CASE WHEN rows = 0 THEN 'zero_rows' WHEN nulls * 1.0 / rows > 0.05 THEN 'null_rate' END AS failed_check
FROM m
