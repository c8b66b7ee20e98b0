-- The rows of 2025-10-02, text unchanged.
SELECT event_id, category, amount FROM event_rows WHERE dt = '2025-10-02'
