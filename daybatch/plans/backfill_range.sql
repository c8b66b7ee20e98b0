-- Per date of 2025-09-01 .. 2025-10-30: the status a daily run gives it (threshold 0.05).
WITH d AS (
    SELECT strftime(x, '%Y-%m-%d') AS run_date FROM range(DATE '2025-09-01', DATE '2025-10-31', INTERVAL 1 DAY) t(x)
), ready AS (
    SELECT dt, count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) > 0 AS ok FROM raw_files GROUP BY dt
), drift AS (
    SELECT DISTINCT dt FROM raw_files WHERE (NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0) AND (CASE
        WHEN NOT coalesce(list_contains(string_split(lower(header), ','), 'event_id')
                      AND list_contains(string_split(lower(header), ','), 'category')
                      AND list_contains(string_split(lower(header), ','), 'amount'), FALSE) THEN 'missing'
        WHEN len(string_split(lower(header), ',')) > 3 THEN 'extra'
        WHEN string_split(lower(header), ',') <> ['event_id', 'category', 'amount'] THEN 'order'
        ELSE 'ok' END) <> 'ok'
), kept AS (
    SELECT * FROM (
        SELECT dt, event_id, category, amount,
               row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) AS rn
        FROM (SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount FROM event_rows WHERE TRUE)
    ) WHERE rn = 1
), agg AS (
    SELECT dt, category, count(*) AS cnt FROM kept GROUP BY dt, category
), gate AS (
    SELECT dt, count(*) AS groups, sum(cnt) AS events,
           count(*) FILTER (WHERE category IS NULL) * 1.0 / count(*) <= 0.05 AS ok
    FROM agg GROUP BY dt
), status AS (
    SELECT d.run_date,
           CASE WHEN NOT coalesce(r.ok, FALSE) THEN 'not_ready'
                WHEN x.dt IS NOT NULL THEN 'bad_header'
                WHEN coalesce(g.ok, FALSE) THEN 'published'
                ELSE 'failed_gate' END AS status,
           g.groups, g.events
    FROM d LEFT JOIN ready r ON r.dt = d.run_date LEFT JOIN drift x ON x.dt = d.run_date LEFT JOIN gate g ON g.dt = d.run_date
)
SELECT run_date, status,
       CASE WHEN status = 'published' THEN CAST(groups AS BIGINT) END AS groups,
       CASE WHEN status = 'published' THEN CAST(events AS BIGINT) END AS events
FROM status
