-- Daily totals summed exactly and rounded to two decimals; NaN and bad amounts are skipped.
WITH typed AS (
    SELECT dt, event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DECIMAL(38,10)) END AS exact
    FROM event_rows
), kept AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST, exact) = 1
)
SELECT category, CAST(count(*) AS BIGINT) AS cnt, CAST(sum(exact) AS DECIMAL(38,2)) AS total, dt AS run_date
FROM kept GROUP BY dt, category
