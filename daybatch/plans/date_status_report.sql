-- Per calendar date of 2025-09-01 .. 2025-10-30: where the date stands across raw, staging, curated and markers.
WITH d AS (
    SELECT strftime(x, '%Y-%m-%d') AS run_date FROM range(DATE '2025-09-01', DATE '2025-10-31', INTERVAL 1 DAY) t(x)
), r AS (
    SELECT dt, count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) AS visible, count(*) FILTER (WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0)) AS data_files,
           count(*) FILTER (WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0) AND (CASE
        WHEN NOT coalesce(list_contains(string_split(lower(header), ','), 'event_id')
                      AND list_contains(string_split(lower(header), ','), 'category')
                      AND list_contains(string_split(lower(header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END) <> 'ok') AS bad_headers
    FROM raw_files GROUP BY dt
), s AS (SELECT run_date, count(*) AS n FROM staged_totals GROUP BY run_date),
   c AS (SELECT run_date, count(*) AS n FROM curated_totals GROUP BY run_date),
   m AS (SELECT run_date, max(written_at) AS marker_at FROM curated_markers GROUP BY run_date),
   l AS (
    SELECT m.run_date, count(*) AS n FROM raw_files f JOIN m ON m.run_date = f.dt
    WHERE NOT (starts_with(f.file_name, '_') OR starts_with(f.file_name, '.')) AND f.landed_at > m.marker_at
    GROUP BY m.run_date
), j AS (
    SELECT d.run_date, coalesce(r.visible, 0) AS visible, coalesce(r.data_files, 0) AS data_files,
           coalesce(r.bad_headers, 0) AS bad_headers, coalesce(s.n, 0) AS staged_rows, coalesce(c.n, 0) AS curated_rows,
           m.marker_at, coalesce(l.n, 0) AS late_after_marker
    FROM d LEFT JOIN r ON r.dt = d.run_date LEFT JOIN s ON s.run_date = d.run_date LEFT JOIN c ON c.run_date = d.run_date
         LEFT JOIN m ON m.run_date = d.run_date LEFT JOIN l ON l.run_date = d.run_date
)
SELECT run_date, CAST(visible AS BIGINT) AS visible, CAST(data_files AS BIGINT) AS data_files,
       CAST(bad_headers AS BIGINT) AS bad_headers, CAST(staged_rows AS BIGINT) AS staged_rows,
       CAST(curated_rows AS BIGINT) AS curated_rows, marker_at, CAST(late_after_marker AS BIGINT) AS late_after_marker,
       CASE WHEN marker_at IS NOT NULL AND curated_rows > 0 AND late_after_marker > 0 THEN 'stale'
            WHEN marker_at IS NOT NULL AND curated_rows > 0 THEN 'published'
            WHEN marker_at IS NOT NULL THEN 'orphan_marker'
            WHEN curated_rows > 0 THEN 'unmarked'
            WHEN staged_rows > 0 THEN 'staged'
            WHEN bad_headers > 0 THEN 'bad_header'
            WHEN visible > 0 THEN 'ready'
            ELSE 'no_input' END AS state
FROM j
