-- Survivors per (dt, event_id), of which an event counts on its earliest date of the month.
WITH kept AS (
    SELECT * FROM (
        SELECT dt, event_id, category, amount,
               row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) AS rn
        FROM (SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount FROM event_rows WHERE TRUE)
    ) WHERE rn = 1
), marked AS (
    SELECT *, substr(dt, 1, 7) AS month,
           event_id IS NULL OR dt = min(dt) OVER (PARTITION BY substr(dt, 1, 7), event_id) AS counts
    FROM kept
)
SELECT month, category, count(*) FILTER (WHERE counts) AS cnt,
       sum(amount) FILTER (WHERE counts) AS total, count(*) AS daily_cnt
FROM marked GROUP BY month, category
