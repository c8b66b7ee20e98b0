-- The rows of 2025-10-02 with typed amounts.
SELECT event_id, category, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(amount) AS DOUBLE) WHEN trim(amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount, dt FROM event_rows WHERE dt = '2025-10-02'
