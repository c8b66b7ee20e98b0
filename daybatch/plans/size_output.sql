-- Per date: rows, the least number of files of at most 1,000,000 rows, the largest file's rows.
SELECT dt, CAST(count(*) AS BIGINT) AS rows, CAST(ceil(count(*) / 1000000.0) AS BIGINT) AS files,
       CAST(least(count(*), 1000000) AS BIGINT) AS max_file_rows
FROM event_rows GROUP BY dt
