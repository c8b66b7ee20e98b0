-- The three leading categories of each date by deduplicated count.
WITH kept AS (
    SELECT * FROM (
        SELECT dt, event_id, category, amount,
               row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) AS rn
        FROM (SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount FROM event_rows WHERE TRUE)
    ) WHERE rn = 1
), agg AS (
    SELECT dt AS run_date, category, CAST(count(*) AS BIGINT) AS cnt, sum(amount) AS total FROM kept GROUP BY dt, category
), r AS (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY cnt DESC,
        (total IS NULL OR isnan(total)) ASC, total DESC, category ASC NULLS LAST) AS rk FROM agg
)
SELECT run_date, CAST(rk AS INTEGER) AS rank, category, cnt, total FROM r WHERE rk <= 3
