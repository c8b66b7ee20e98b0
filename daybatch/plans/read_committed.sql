-- Curated rows of dates that carry a marker.
SELECT category, cnt, total, run_date FROM curated_totals
WHERE run_date IN (SELECT run_date FROM curated_markers)
