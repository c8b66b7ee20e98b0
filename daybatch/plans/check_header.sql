-- Header verdict of every visible, non-empty file.
SELECT file_path, dt, header, CASE
        WHEN NOT coalesce(list_contains(string_split(lower(header), ','), 'event_id')
                      AND list_contains(string_split(lower(header), ','), 'category')
                      AND list_contains(string_split(lower(header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END AS verdict FROM raw_files WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0)
