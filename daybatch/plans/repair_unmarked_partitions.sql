-- Curated dates without marker and markers without curated rows.
WITH d AS (SELECT run_date, count(*) AS rows FROM curated_totals GROUP BY run_date),
     m AS (SELECT DISTINCT run_date FROM curated_markers)
SELECT coalesce(d.run_date, m.run_date) AS run_date,
       CASE WHEN m.run_date IS NULL THEN 'unmarked' ELSE 'orphan_marker' END AS problem,
       CAST(coalesce(d.rows, 0) AS BIGINT) AS rows
FROM d FULL JOIN m ON d.run_date = m.run_date
WHERE d.run_date IS NULL OR m.run_date IS NULL
