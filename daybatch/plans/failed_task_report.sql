-- Per stage attempt with failures: failed events, retried attempts, reasons.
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
)
SELECT app_id, stage_id, stage_attempt,
       CAST(count(*) FILTER (WHERE reason <> 'Success') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE attempt > 0) AS BIGINT) AS retried,
       list_sort(list(DISTINCT reason) FILTER (WHERE reason <> 'Success')) AS reasons
FROM tasks GROUP BY ALL HAVING count(*) FILTER (WHERE reason <> 'Success') > 0
