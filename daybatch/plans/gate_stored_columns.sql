-- The gate's verdict when dates ending in 05 were stored without total and those ending in 15 without category.
WITH m AS (
    SELECT run_date, CASE WHEN run_date LIKE '%05' THEN ['total'] WHEN run_date LIKE '%15' THEN ['category'] ELSE CAST([] AS VARCHAR[]) END AS missing,
           count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls
    FROM staged_totals GROUP BY run_date
), j AS (
    SELECT run_date, missing, CAST(rows AS BIGINT) AS rows, CASE WHEN NOT list_contains(missing, 'category') THEN nulls * 1.0 / rows END AS null_rate,
           CASE WHEN len(missing) > 0 THEN 'missing_columns' WHEN nulls * 1.0 / rows > 0.05 THEN 'null_rate' END AS failed_check
    FROM m
)
SELECT run_date, missing, rows, null_rate, failed_check IS NULL AS passed, failed_check FROM j
