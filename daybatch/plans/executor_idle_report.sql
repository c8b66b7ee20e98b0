-- Per app: executors, the time they were held and the time they ran tasks, counted at each start and end of a task.
WITH lines AS (
    SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, json_extract_string(line, '$.Event') AS event, line FROM task_log_lines WHERE json_valid(line)
), tasks AS (
    SELECT app_id, json_extract_string(line, '$."Task Info"."Executor ID"') AS executor, CAST(json_extract(line, '$."Task Info"."Launch Time"') AS BIGINT) AS a,
           CAST(json_extract(line, '$."Task Info"."Finish Time"') AS BIGINT) AS b
    FROM lines WHERE event = 'SparkListenerTaskEnd'
), stamps AS (
    SELECT app_id, event, json_extract_string(line, '$."Executor ID"') AS executor, CAST(json_extract(line, '$.Timestamp') AS BIGINT) AS moment
    FROM lines WHERE event IN ('SparkListenerExecutorAdded', 'SparkListenerApplicationEnd')
), starts AS (
    SELECT app_id, executor, min(moment) AS start FROM (
        SELECT app_id, executor, a AS moment FROM tasks UNION ALL SELECT app_id, executor, moment FROM stamps WHERE event = 'SparkListenerExecutorAdded')
    GROUP BY ALL
), ends AS (
    SELECT app_id, coalesce(max(moment) FILTER (WHERE is_end), max(moment)) AS until FROM (
        SELECT app_id, b AS moment, FALSE AS is_end FROM tasks UNION ALL SELECT app_id, moment, event = 'SparkListenerApplicationEnd' FROM stamps)
    GROUP BY app_id
), edges AS (
    SELECT app_id, executor, moment, sum(sum(change)) OVER (PARTITION BY app_id, executor ORDER BY moment) AS running, lead(moment) OVER (PARTITION BY app_id, executor ORDER BY moment) AS next
    FROM (SELECT app_id, executor, a AS moment, 1 AS change FROM tasks UNION ALL SELECT app_id, executor, b, -1 FROM tasks) GROUP BY app_id, executor, moment
), active AS (
    SELECT app_id, sum(next - moment) FILTER (WHERE running > 0) AS active_ms FROM edges GROUP BY app_id
), held AS (
    SELECT app_id, count(*) AS executors, sum(until - start) AS held_ms FROM starts JOIN ends USING (app_id) GROUP BY app_id
)
SELECT app_id, CAST(executors AS BIGINT) AS executors, CAST(held_ms AS BIGINT) AS held_ms, CAST(coalesce(active_ms, 0) AS BIGINT) AS active_ms,
       CASE WHEN held_ms <> 0 THEN 1 - coalesce(active_ms, 0) / held_ms END AS idle_share
FROM held LEFT JOIN active USING (app_id)
