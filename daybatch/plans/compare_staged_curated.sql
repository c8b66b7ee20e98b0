-- Per date: row counts and multiset differences between staging and curated.
WITH s AS (SELECT category, cnt, total, run_date, count(*) AS n FROM staged_totals GROUP BY ALL),
     c AS (SELECT category, cnt, total, run_date, count(*) AS n FROM curated_totals GROUP BY ALL),
     j AS (
        SELECT coalesce(s.run_date, c.run_date) AS run_date, coalesce(s.n, 0) AS sn, coalesce(c.n, 0) AS cn
        FROM s FULL JOIN c ON s.category IS NOT DISTINCT FROM c.category AND s.cnt IS NOT DISTINCT FROM c.cnt
             AND s.total IS NOT DISTINCT FROM c.total AND s.run_date = c.run_date
     )
SELECT run_date, CAST(sum(sn) AS BIGINT) AS staged_rows, CAST(sum(cn) AS BIGINT) AS curated_rows,
       CAST(sum(greatest(sn - cn, 0)) AS BIGINT) AS only_staged, CAST(sum(greatest(cn - sn, 0)) AS BIGINT) AS only_curated,
       sum(greatest(sn - cn, 0)) = 0 AND sum(greatest(cn - sn, 0)) = 0 AS same
FROM j GROUP BY run_date
