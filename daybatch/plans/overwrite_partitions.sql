-- The curated table after writing staged rows of 2025-10-01 .. 2025-10-07.
WITH w AS (
    SELECT * FROM staged_totals
    WHERE run_date IN ('2025-10-01', '2025-10-02', '2025-10-03', '2025-10-04', '2025-10-05', '2025-10-06', '2025-10-07')
)
SELECT category, cnt, total, run_date FROM w
UNION ALL
SELECT category, cnt, total, run_date FROM curated_totals WHERE run_date NOT IN (SELECT run_date FROM w)
