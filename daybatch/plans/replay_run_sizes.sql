-- Each application's tasks replayed in order of their id on 2 cores an executor, stage attempts one after another.
WITH RECURSIVE tasks AS (
    SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
           CAST(json_extract(line, '$."Stage ID"') AS BIGINT) AS stage_id,
           CAST(json_extract(line, '$."Stage Attempt ID"') AS BIGINT) AS stage_attempt,
           CAST(json_extract(line, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
           CAST(json_extract(line, '$."Task Info"."Finish Time"') AS BIGINT)
             - CAST(json_extract(line, '$."Task Info"."Launch Time"') AS BIGINT) AS ms
    FROM (SELECT * FROM task_log_lines WHERE json_valid(line))
    WHERE json_extract_string(line, '$.Event') = 'SparkListenerTaskEnd'
), attempts AS (
    SELECT app_id, stage_id, stage_attempt, list(ms ORDER BY task_id, ms) AS ms FROM tasks GROUP BY ALL
), replay AS (
    SELECT app_id, stage_id, stage_attempt, executors, ms, 0 AS done, list_transform(range(2 * executors), lambda x: CAST(0 AS BIGINT)) AS free
    FROM attempts, (SELECT unnest([1, 2, 3, 4, 8, 16]) AS executors)
    UNION ALL
    SELECT app_id, stage_id, stage_attempt, executors, ms, done + 1, list_sort(list_append(free[2:], free[1] + ms[done + 1]))
    FROM replay WHERE done < len(ms)
)
SELECT app_id, executors, CAST(sum(list_max(free)) AS BIGINT) AS est_ms, CAST(sum(list_max(ms)) AS BIGINT) AS floor_ms,
       CASE WHEN sum(list_max(free)) <> 0 THEN sum(list_sum(ms)) / (2 * executors * sum(list_max(free))) END AS core_use
FROM replay WHERE done = len(ms) GROUP BY app_id, executors
