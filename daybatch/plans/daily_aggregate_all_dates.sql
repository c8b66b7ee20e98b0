-- The daily aggregate of every date: survivors per (dt, event_id), count and sum per (dt, category).
WITH kept AS (
    SELECT * FROM (
        SELECT dt, event_id, category, amount,
               row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) AS rn
        FROM (SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount FROM event_rows WHERE TRUE)
    ) WHERE rn = 1
)
SELECT category, CAST(count(*) AS BIGINT) AS cnt, sum(amount) AS total, dt AS run_date
FROM kept GROUP BY dt, category
