-- Rows readers trust for 2025-10-02 after the daily run (threshold 0.05).
WITH ready AS (
    SELECT count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) > 0 AS ok FROM raw_files WHERE dt = '2025-10-02'
), clean AS (
    SELECT count(*) FILTER (WHERE (CASE
        WHEN NOT coalesce(list_contains(string_split(lower(header), ','), 'event_id')
                      AND list_contains(string_split(lower(header), ','), 'category')
                      AND list_contains(string_split(lower(header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END) <> 'ok') = 0 AS ok FROM raw_files WHERE dt = '2025-10-02' AND (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0)
), kept AS (
    SELECT * FROM (
        SELECT dt, event_id, category, amount,
               row_number() OVER (PARTITION BY event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) AS rn
        FROM (SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount FROM event_rows WHERE dt = '2025-10-02')
    ) WHERE rn = 1
), agg AS (
    SELECT category, CAST(count(*) AS BIGINT) AS cnt, sum(amount) AS total, '2025-10-02' AS run_date FROM kept GROUP BY category
), gate AS (
    SELECT count(*) > 0 AND count(*) FILTER (WHERE category IS NULL) * 1.0 / count(*) <= 0.05 AS ok FROM agg
), pass AS (
    SELECT (SELECT ok FROM ready) AND (SELECT ok FROM clean) AND (SELECT ok FROM gate) AS ok
)
SELECT category, cnt, total, run_date FROM agg WHERE (SELECT ok FROM pass)
UNION ALL
SELECT category, cnt, total, run_date FROM curated_totals
WHERE NOT (SELECT ok FROM pass) AND run_date = '2025-10-02' AND run_date IN (SELECT run_date FROM curated_markers)
