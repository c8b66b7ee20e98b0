-- Readiness of 2025-10-02.
SELECT '2025-10-02' AS run_date, CAST(count(*) AS BIGINT) AS objects,
       CAST(count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) AS BIGINT) AS visible,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) > 0 AS has_input
FROM raw_files WHERE dt = '2025-10-02'
