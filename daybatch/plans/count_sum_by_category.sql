-- Rows and amount sum per (dt, category), no dedup.
SELECT dt, category, CAST(count(*) AS BIGINT) AS cnt, sum(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END) AS total
FROM event_rows GROUP BY dt, category
