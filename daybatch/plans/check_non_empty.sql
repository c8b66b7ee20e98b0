-- Staged rows per calendar date of the range.
WITH d AS (
    SELECT strftime(x, '%Y-%m-%d') AS run_date FROM range(DATE '2025-09-01', DATE '2025-10-31', INTERVAL 1 DAY) t(x)
), s AS (SELECT run_date, count(*) AS rows FROM staged_totals GROUP BY run_date)
SELECT d.run_date, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, coalesce(s.rows, 0) = 0 AS empty
FROM d LEFT JOIN s ON s.run_date = d.run_date
