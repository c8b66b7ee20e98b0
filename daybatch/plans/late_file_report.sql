-- Data files landed after 02:00 of the day after their date.
WITH c AS (SELECT file_path, count(*) AS rows FROM event_rows GROUP BY file_path)
SELECT f.file_path, f.dt, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us((CAST(CAST(f.dt AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 2 HOUR))) / 3.6e9 AS hours_late,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM raw_files f LEFT JOIN c ON c.file_path = f.file_path
WHERE (NOT (starts_with(f.file_name, '_') OR starts_with(f.file_name, '.')) AND f.size_bytes > 0) AND f.landed_at > (CAST(CAST(f.dt AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 2 HOUR)
