-- Per calendar date of the range: what the raw zone holds.
WITH d AS (
    SELECT strftime(x, '%Y-%m-%d') AS run_date FROM range(DATE '2025-09-01', DATE '2025-10-31', INTERVAL 1 DAY) t(x)
), l AS (
    SELECT dt, count(*) AS objects, count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) AS visible,
           count(*) FILTER (WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0)) AS data_files,
           coalesce(sum(size_bytes) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))), 0) AS bytes,
           max(landed_at) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) AS last_landed
    FROM raw_files GROUP BY dt
)
SELECT d.run_date, CAST(coalesce(objects, 0) AS BIGINT) AS objects, CAST(coalesce(visible, 0) AS BIGINT) AS visible,
       CAST(coalesce(data_files, 0) AS BIGINT) AS data_files, CAST(coalesce(bytes, 0) AS BIGINT) AS bytes,
       coalesce(visible, 0) > 0 AS has_input, coalesce(data_files, 0) > 0 AS has_data, last_landed
FROM d LEFT JOIN l ON l.dt = d.run_date
