-- Versions of every event: its state at each arrival where it differs from the arrival before.
WITH arrivals AS (
    SELECT event_id, landed_at, category, amount FROM event_rows JOIN raw_files USING (file_path)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, landed_at ORDER BY category ASC NULLS LAST, amount ASC NULLS LAST) = 1
), starts AS (
    SELECT * FROM arrivals
    WINDOW w AS (PARTITION BY event_id ORDER BY landed_at)
    QUALIFY row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w
)
SELECT event_id, CAST(row_number() OVER w AS INTEGER) AS version, category, amount,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY event_id ORDER BY landed_at)
