-- Distinct rows over all six columns.
SELECT DISTINCT file_path, dt, event_id, category, amount, channel FROM event_rows
