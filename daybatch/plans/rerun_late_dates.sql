-- Published dates with visible objects landed after the latest marker.
WITH m AS (SELECT run_date, max(written_at) AS marker_at FROM curated_markers GROUP BY run_date)
SELECT m.run_date, CAST(count(*) AS BIGINT) AS late_files, CAST(sum(f.size_bytes) AS BIGINT) AS late_bytes,
       min(f.landed_at) AS first_late, max(m.marker_at) AS marker_at
FROM raw_files f JOIN m ON m.run_date = f.dt
WHERE NOT (starts_with(f.file_name, '_') OR starts_with(f.file_name, '.')) AND f.landed_at > m.marker_at
GROUP BY m.run_date
