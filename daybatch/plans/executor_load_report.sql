-- Per app and executor: tasks, busy time, shuffle read, share of the app's busy time.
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
), e AS (
    SELECT app_id, executor_id, CAST(count(*) AS BIGINT) AS tasks, CAST(sum(duration_ms) AS BIGINT) AS busy_ms,
           CAST(sum(shuffle_read) AS BIGINT) AS shuffle_read
    FROM tasks GROUP BY ALL
)
SELECT *, CASE WHEN sum(busy_ms) OVER (PARTITION BY app_id) <> 0 THEN busy_ms / sum(busy_ms) OVER (PARTITION BY app_id) END AS busy_share
FROM e
