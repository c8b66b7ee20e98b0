-- Category values equal after NFC, trimming spaces and tabs, and lower-casing.
WITH v AS (
    SELECT category, count(*) AS n FROM event_rows WHERE category IS NOT NULL GROUP BY category
)
SELECT lower(trim(nfc_normalize(category), ' ' || chr(9))) AS norm, list_sort(list(category)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY 1 HAVING count(*) >= 2
