-- Per date and category: how staging differs from curated, each side reduced to one row per group.
WITH s AS (
    SELECT run_date, category, count(*) AS rows, sum(cnt) AS cnt, sum(total) AS total FROM staged_totals GROUP BY ALL
), c AS (
    SELECT run_date, category, count(*) AS rows, sum(cnt) AS cnt, sum(total) AS total FROM curated_totals GROUP BY ALL
), j AS (
    SELECT coalesce(s.run_date, c.run_date) AS run_date,
           CASE WHEN s.run_date IS NOT NULL THEN s.category ELSE c.category END AS category,
           CAST(s.rows AS BIGINT) AS staged_rows, CAST(s.cnt AS BIGINT) AS staged_cnt, s.total AS staged_total,
           CAST(c.rows AS BIGINT) AS curated_rows, CAST(c.cnt AS BIGINT) AS curated_cnt, c.total AS curated_total
    FROM s FULL JOIN c ON s.run_date = c.run_date AND s.category IS NOT DISTINCT FROM c.category
)
SELECT *, CASE WHEN curated_rows IS NULL THEN 'added'
               WHEN staged_rows IS NULL THEN 'removed'
               WHEN staged_rows <> curated_rows OR staged_cnt <> curated_cnt
                    OR NOT (staged_total IS NOT DISTINCT FROM curated_total OR (isnan(staged_total) AND isnan(curated_total)))
               THEN 'changed' END AS change
FROM j
WHERE curated_rows IS NULL OR staged_rows IS NULL OR staged_rows <> curated_rows OR staged_cnt <> curated_cnt
      OR NOT (staged_total IS NOT DISTINCT FROM curated_total OR (isnan(staged_total) AND isnan(curated_total)))
