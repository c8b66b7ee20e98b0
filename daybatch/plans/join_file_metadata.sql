-- Every raw row with its file's header, size, landing time and lateness.
SELECT e.file_path, e.dt, e.event_id, e.category, e.amount, f.header, f.size_bytes, f.landed_at,
       f.landed_at > (CAST(CAST(e.dt AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 2 HOUR) AS late
FROM event_rows e LEFT JOIN raw_files f ON f.file_path = e.file_path
