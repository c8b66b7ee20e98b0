-- The curated table after merging every staged date that passes the gate (threshold 0.05).
WITH g AS (
    SELECT run_date FROM staged_totals GROUP BY run_date
    HAVING count(*) > 0 AND count(*) FILTER (WHERE category IS NULL) * 1.0 / count(*) <= 0.05
), p AS (SELECT run_date FROM g WHERE (regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(run_date, '%Y-%m-%d'), '%Y-%m-%d') = run_date))
SELECT category, cnt, total, run_date FROM staged_totals WHERE run_date IN (SELECT run_date FROM p)
UNION ALL
SELECT category, cnt, total, run_date FROM curated_totals WHERE run_date NOT IN (SELECT run_date FROM p)
