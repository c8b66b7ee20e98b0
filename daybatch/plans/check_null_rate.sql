-- Per staged date: null-category share by rows and by events (threshold 0.0).
SELECT run_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE category IS NULL) * 1.0 / count(*) AS null_rate,
       CASE WHEN sum(cnt) <> 0 THEN coalesce(sum(cnt) FILTER (WHERE category IS NULL), 0) * 1.0 / sum(cnt) END AS event_null_rate,
       count(*) FILTER (WHERE category IS NULL) * 1.0 / count(*) <= 0.0 AS passed
FROM staged_totals GROUP BY run_date
