-- Per file, the event ids that earlier files brought already, and the earlier file sharing the most.
WITH held AS (
    SELECT DISTINCT file_path, event_id, landed_at FROM event_rows JOIN raw_files USING (file_path) WHERE event_id IS NOT NULL
), counted AS (
    SELECT file_path, count(*) AS ids, count(*) FILTER (WHERE place > 1) AS resent_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_path) AS place FROM held)
    GROUP BY file_path
), shared AS (
    SELECT b.file_path, a.file_path AS source_file, count(*) AS shared_ids
    FROM held a JOIN held b ON a.event_id = b.event_id AND (a.landed_at, a.file_path) < (b.landed_at, b.file_path)
    GROUP BY b.file_path, a.file_path, a.landed_at
    QUALIFY row_number() OVER (PARTITION BY b.file_path ORDER BY count(*) DESC, a.landed_at, a.file_path) = 1
)
SELECT file_path, ids, resent_ids, resent_ids / ids AS resent_share, source_file, coalesce(shared_ids, 0) AS shared_ids
FROM counted LEFT JOIN shared USING (file_path)
