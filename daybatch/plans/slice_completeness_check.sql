-- Rows known at each date's cut-off against the median of the latest seven dates before it that had any by then.
WITH d AS (
    SELECT strftime(x, '%Y-%m-%d') AS run_date, x + INTERVAL 26 HOUR AS cutoff FROM range(DATE '2025-09-01', DATE '2025-10-31', INTERVAL 1 DAY) t(x)
), f AS (
    SELECT r.dt, r.landed_at, count(*) AS n FROM event_rows e JOIN raw_files r USING (file_path) GROUP BY ALL
), known AS (
    SELECT d.run_date, f.dt, sum(f.n) AS n FROM d JOIN f ON f.landed_at <= d.cutoff AND f.dt <= d.run_date GROUP BY ALL
), earlier AS (
    SELECT run_date, n FROM known WHERE dt < run_date QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY dt DESC) <= 7
), b AS (
    SELECT run_date, median(n) AS baseline FROM earlier GROUP BY run_date
)
SELECT d.run_date, CAST(coalesce(k.n, 0) AS BIGINT) AS rows, b.baseline, coalesce(k.n, 0) / b.baseline AS ratio,
       CASE WHEN k.n IS NULL THEN 'missing' WHEN b.baseline IS NULL THEN 'no_baseline' WHEN k.n / b.baseline < 0.5 THEN 'partial' ELSE 'complete' END AS verdict
FROM d LEFT JOIN known k ON k.run_date = d.run_date AND k.dt = d.run_date LEFT JOIN b ON b.run_date = d.run_date
