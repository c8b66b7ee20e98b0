-- Salted and unsalted aggregation runs side by side: elapsed time and worst stage skew per app.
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
),
ev AS (
    SELECT log_path, regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id,
           json_extract_string(line, '$.Event') AS event,
           json_extract_string(line, '$."App Name"') AS app_name,
           CAST(json_extract(line, '$.Timestamp') AS BIGINT) AS ts,
           CAST(json_extract(line, '$."Stage Info"."Stage ID"') AS BIGINT) AS sid,
           CAST(json_extract(line, '$."Stage Info"."Stage Attempt ID"') AS BIGINT) AS said
    FROM (SELECT * FROM task_log_lines WHERE json_valid(line))
), a AS (
    SELECT log_path, any_value(app_id) AS app_id,
           max(app_name) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
           max(ts) FILTER (WHERE event = 'SparkListenerApplicationStart') AS started_ms,
           max(ts) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS ended_ms,
           CAST(count(DISTINCT (sid, said)) FILTER (WHERE event = 'SparkListenerStageCompleted') AS BIGINT) AS stages,
           CAST(count(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS BIGINT) AS tasks,
           count(*) FILTER (WHERE event = 'SparkListenerApplicationEnd') > 0 AS complete
    FROM ev GROUP BY log_path
),
runs AS (
SELECT app_id, app_name,
       TRY_CAST(nullif(regexp_extract(app_name, '^daily-agg-salt([0-9]+)-', 1), '') AS INTEGER) AS salt,
       CASE WHEN length(app_name) >= 10 THEN right(app_name, 10) END AS run_date,
       started_ms, ended_ms, stages, tasks, complete
FROM a
), ratios AS (
    SELECT app_id, max(CASE WHEN median_ms <> 0 THEN max_ms / median_ms END) AS worst_duration_ratio,
           max(CASE WHEN median_read <> 0 THEN max_read / median_read END) AS worst_read_ratio
    FROM skew GROUP BY app_id
)
SELECT r.run_date, r.salt, r.app_id, r.ended_ms - r.started_ms AS elapsed_ms, r.tasks,
       x.worst_duration_ratio, x.worst_read_ratio
FROM runs r LEFT JOIN ratios x USING (app_id)
WHERE r.salt IS NOT NULL
