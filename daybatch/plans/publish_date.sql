-- Curated rows of 2025-10-25 after publishing: its staged rows.
SELECT category, cnt, total, run_date FROM staged_totals WHERE run_date = '2025-10-25'
