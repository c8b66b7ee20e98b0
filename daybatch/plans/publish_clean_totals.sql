-- Published daily totals with categories compared by normal form; gate threshold 0.05.
WITH files AS (
    SELECT dt, coalesce(lower(header) = 'event_id,category,amount', FALSE) AS sound
    FROM raw_files WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes > 0
), dates AS (
    SELECT dt FROM files GROUP BY dt HAVING bool_and(sound)
), spellings AS (
    SELECT category, lower(trim(nfc_normalize(category), ' ' || chr(9))) AS norm, count(*) AS n
    FROM event_rows WHERE category IS NOT NULL GROUP BY category
), shown AS (
    SELECT norm, category AS shown FROM spellings QUALIFY row_number() OVER (PARTITION BY norm ORDER BY n DESC, category) = 1
), kept AS (
    SELECT dt, norm, amount
    FROM (SELECT dt, event_id, norm, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount
          FROM event_rows LEFT JOIN spellings USING (category) WHERE dt IN (SELECT dt FROM dates))
    QUALIFY row_number() OVER (PARTITION BY dt, event_id ORDER BY norm ASC NULLS LAST, amount ASC NULLS LAST) = 1
), totals AS (
    SELECT norm, count(*) AS cnt, sum(amount) AS total, dt AS run_date FROM kept GROUP BY dt, norm
), passed AS (
    SELECT run_date FROM totals GROUP BY run_date HAVING count(*) FILTER (WHERE norm IS NULL) / count(*) <= 0.05
)
SELECT shown AS category, CAST(cnt AS BIGINT) AS cnt, total, run_date
FROM totals LEFT JOIN shown USING (norm) WHERE run_date IN (SELECT run_date FROM passed)
