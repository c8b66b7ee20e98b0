-- Every version of ids whose copies disagree within a date.
WITH v AS (
    SELECT dt, event_id, category, amount, CAST(count(*) AS BIGINT) AS copies
    FROM event_rows WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT dt, event_id, category, amount, copies FROM v
WHERE (dt, event_id) IN (SELECT dt, event_id FROM v GROUP BY ALL HAVING count(*) >= 2)
