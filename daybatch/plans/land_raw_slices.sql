-- Every event row, text unchanged.
SELECT dt, event_id, category, amount FROM event_rows
