-- Per date: rows, categories, top category with its rows and share, runner-up rows.
WITH c AS (
    SELECT dt, category, count(*) AS n FROM event_rows GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY n DESC, category ASC NULLS LAST) AS rk FROM c
)
SELECT dt, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS categories,
       max(category) FILTER (WHERE rk = 1) AS top_category,
       CAST(max(n) FILTER (WHERE rk = 1) AS BIGINT) AS top_rows,
       max(n) FILTER (WHERE rk = 1) * 1.0 / sum(n) AS top_share,
       CAST(coalesce(max(n) FILTER (WHERE rk = 2), 0) AS BIGINT) AS second_rows
FROM r GROUP BY dt
