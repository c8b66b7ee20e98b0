-- Totals of published dates with late rows: without those rows, and with all.
WITH published AS (
    SELECT run_date AS dt, max(written_at) AS published_at FROM curated_markers GROUP BY run_date
), typed AS (
    SELECT e.dt, event_id, category, landed_at > published_at AS late,
           CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount
    FROM event_rows e JOIN raw_files USING (file_path) JOIN published p ON p.dt = e.dt
), chosen AS (
    SELECT * FROM typed WHERE dt IN (SELECT dt FROM typed WHERE late)
), before AS (
    SELECT * FROM chosen WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) = 1
), after AS (
    SELECT * FROM chosen
    QUALIFY row_number() OVER (PARTITION BY dt, event_id ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) = 1
), sides AS (
    SELECT dt, category, 1 AS b, 0 AS a, amount AS x, NULL AS y FROM before
    UNION ALL SELECT dt, category, 0, 1, NULL, amount FROM after
)
SELECT dt AS run_date, category, CAST(sum(b) AS BIGINT) AS cnt_then, sum(x) AS total_then, CAST(sum(a) AS BIGINT) AS cnt_now, sum(y) AS total_now
FROM sides GROUP BY dt, category
