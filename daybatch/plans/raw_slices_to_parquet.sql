-- Typed rows of every date whose data files all have clean headers.
WITH bad AS (
    SELECT DISTINCT dt FROM raw_files WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0) AND (CASE
        WHEN NOT coalesce(list_contains(string_split(lower(header), ','), 'event_id')
                      AND list_contains(string_split(lower(header), ','), 'category')
                      AND list_contains(string_split(lower(header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END) <> 'ok'
)
SELECT event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount, dt FROM event_rows WHERE dt NOT IN (SELECT dt FROM bad)
