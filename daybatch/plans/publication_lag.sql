-- Per published date: hours from 02:00 of the next day to the latest marker, and data files around it.
WITH m AS (SELECT run_date, max(written_at) AS marker_at FROM curated_markers GROUP BY run_date),
     f AS (SELECT dt, landed_at FROM raw_files WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0))
SELECT m.run_date, max(m.marker_at) AS marker_at,
       (epoch_us(max(m.marker_at)) - epoch_us(CAST(CAST(m.run_date AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 2 HOUR)) / 3.6e9 AS lag_hours,
       CAST(count(f.landed_at) AS BIGINT) AS data_files,
       CAST(count(*) FILTER (WHERE f.landed_at > m.marker_at) AS BIGINT) AS files_after_marker,
       max(f.landed_at) AS last_landed
FROM m LEFT JOIN f ON f.dt = m.run_date
GROUP BY m.run_date
