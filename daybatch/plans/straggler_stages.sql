-- Stages whose longest task exceeds 5 times the median, with that task.
WITH tasks AS (
    SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
           CAST(json_extract(line, '$."Stage ID"') AS BIGINT) AS stage_id,
           CAST(json_extract(line, '$."Stage Attempt ID"') AS BIGINT) AS stage_attempt,
           CAST(json_extract(line, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
           CAST(json_extract(line, '$."Task Info"."Attempt"') AS BIGINT) AS attempt,
           json_extract_string(line, '$."Task Info"."Executor ID"') AS executor_id,
           CAST(json_extract(line, '$."Task Info"."Finish Time"') AS BIGINT)
             - CAST(json_extract(line, '$."Task Info"."Launch Time"') AS BIGINT) AS duration_ms,
           CAST(json_extract(line, '$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"') AS BIGINT)
             + CAST(json_extract(line, '$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"') AS BIGINT) AS shuffle_read,
           json_extract_string(line, '$."Task End Reason"."Reason"') AS reason
    FROM (SELECT * FROM task_log_lines WHERE json_valid(line))
    WHERE json_extract_string(line, '$.Event') = 'SparkListenerTaskEnd'
), skew AS (
    SELECT app_id, stage_id, stage_attempt, CAST(count(*) AS BIGINT) AS tasks,
           max(duration_ms) AS max_ms, CAST(median(duration_ms) AS DOUBLE) AS median_ms,
           max(shuffle_read) AS max_read, CAST(median(shuffle_read) AS DOUBLE) AS median_read
    FROM tasks GROUP BY ALL
), longest AS (
    SELECT * FROM (
        SELECT app_id, stage_id, stage_attempt, task_id, executor_id,
               row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt ORDER BY duration_ms DESC, task_id ASC) AS rk
        FROM tasks
    ) WHERE rk = 1
)
SELECT s.app_id, s.stage_id, s.stage_attempt, s.max_ms / s.median_ms AS duration_ratio,
       l.task_id AS straggler_task, l.executor_id AS straggler_executor
FROM skew s JOIN longest l USING (app_id, stage_id, stage_attempt)
WHERE s.median_ms <> 0 AND s.max_ms / s.median_ms > 5.0
