-- Final table after every file has arrived: typed rows of every file with a clean header.
SELECT e.file_path, e.dt, e.event_id, e.category, CASE WHEN regexp_full_match(trim(e.amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(e.amount) AS DOUBLE) WHEN trim(e.amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount
FROM event_rows e JOIN raw_files f ON f.file_path = e.file_path
WHERE (NOT (starts_with(f.file_name, '_') OR starts_with(f.file_name, '.')) AND f.size_bytes > 0) AND (CASE
        WHEN NOT coalesce(list_contains(string_split(lower(f.header), ','), 'event_id')
                      AND list_contains(string_split(lower(f.header), ','), 'category')
                      AND list_contains(string_split(lower(f.header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(f.header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(f.header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END) = 'ok'
