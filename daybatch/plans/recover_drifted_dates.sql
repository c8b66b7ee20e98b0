-- The daily aggregate of the dates that drifted headers keep out although no file lacks a column.
WITH files AS (
    SELECT dt, (CASE
        WHEN NOT coalesce(list_contains(string_split(lower(header), ','), 'event_id')
                      AND list_contains(string_split(lower(header), ','), 'category')
                      AND list_contains(string_split(lower(header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END) AS verdict
    FROM raw_files WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0)
), dates AS (
    SELECT dt FROM files GROUP BY dt HAVING bool_or(verdict IN ('order', 'extra')) AND NOT bool_or(verdict = 'missing')
), kept AS (
    SELECT * FROM (
        SELECT dt, event_id, category, amount,
               row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) AS rn
        FROM (SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount FROM event_rows WHERE TRUE)
    ) WHERE rn = 1
)
SELECT category, CAST(count(*) AS BIGINT) AS cnt, sum(amount) AS total, dt AS run_date
FROM kept WHERE dt IN (SELECT dt FROM dates) GROUP BY dt, category
