-- Staged rows of 2025-10-04, run_date kept as text.
SELECT category, cnt, total, run_date FROM staged_totals WHERE run_date = '2025-10-04'
