-- Per date: rows, null ids, distinct ids, repeated rows, conflicting ids, bad amounts.
WITH triples AS (
    SELECT dt, event_id, category, amount, count(*) AS copies FROM event_rows GROUP BY ALL
), per_id AS (
    SELECT dt, event_id, count(*) AS versions FROM triples GROUP BY ALL
), base AS (
    SELECT dt, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_ids,
           CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_ids,
           CAST(count(*) FILTER (WHERE CASE WHEN amount IS NULL THEN NULL WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN 'number' WHEN trim(amount) = 'NaN' THEN 'nan' ELSE 'unparseable' END = 'unparseable') AS BIGINT) AS bad_amounts
    FROM event_rows GROUP BY dt
)
SELECT b.dt, b.rows, b.null_ids, b.distinct_ids,
       CAST(b.rows - (SELECT count(*) FROM triples t WHERE t.dt = b.dt) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM per_id p WHERE p.dt = b.dt AND p.event_id IS NOT NULL AND p.versions >= 2) AS BIGINT) AS conflicting_ids,
       b.bad_amounts
FROM base b
