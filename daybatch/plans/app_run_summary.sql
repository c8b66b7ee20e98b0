-- One row per event log.
WITH ev AS (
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
)
SELECT app_id, app_name,
       TRY_CAST(nullif(regexp_extract(app_name, '^daily-agg-salt([0-9]+)-', 1), '') AS INTEGER) AS salt,
       CASE WHEN length(app_name) >= 10 THEN right(app_name, 10) END AS run_date,
       started_ms, ended_ms, stages, tasks, complete
FROM a
