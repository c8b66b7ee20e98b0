-- Non-null ids under two or more dates.
SELECT event_id, CAST(count(DISTINCT dt) AS BIGINT) AS dates, min(dt) AS first_dt, max(dt) AS last_dt,
       CAST(count(*) AS BIGINT) AS rows
FROM event_rows WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT dt) >= 2
