"""Event-log reports over made-up Spark event-log lines."""

import json

from daybatch.operators import tasklog

PATH = "spark-events/eventlog_v2_app-1/events_1_app-1.zstd"


def _task(stage, task, launch, finish, executor="1", reason="Success", attempt=0, remote=0, local=0):
    return json.dumps({
        "Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0,
        "Task End Reason": {"Reason": reason},
        "Task Info": {"Task ID": task, "Attempt": attempt, "Launch Time": launch, "Finish Time": finish, "Executor ID": executor},
        "Task Metrics": {"Shuffle Read Metrics": {"Remote Bytes Read": remote, "Local Bytes Read": local}},
    })


def lines(spark):
    events = [
        json.dumps({"Event": "SparkListenerApplicationStart", "App Name": "daily-agg-salt16-2026-06-01", "Timestamp": 100}),
        _task(0, 1, 0, 10, remote=5),
        _task(0, 2, 0, 20, executor="2", remote=5, local=5),
        _task(0, 3, 0, 30, reason="ExceptionFailure"),
        _task(0, 4, 0, 400, executor="2", attempt=1),
        _task(1, 5, 0, 0),
        json.dumps({"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0}}),
        '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,"Task Info":{"Task ID":9,',
    ]
    return spark.createDataFrame([(PATH, i + 1, e) for i, e in enumerate(events)], "log_path string, line_no long, line string")


def test_skew_report_even_median_and_zero_median(spark):
    out = {r.stage_id: r for r in tasklog.task_skew_report(lines(spark)).collect()}
    s0 = out[0]
    assert (s0.app_id, s0.tasks, s0.max_ms, s0.median_ms) == ("app-1", 4, 400, 25.0)
    assert s0.duration_ratio == 16.0 and s0.median_read == 2.5 and s0.read_ratio == 4.0
    assert out[1].duration_ratio is None and out[1].read_ratio is None


def test_straggler_failures_and_executors(spark):
    (st,) = tasklog.straggler_stages(lines(spark), 5.0).collect()
    assert (st.stage_id, st.straggler_task, st.straggler_executor) == (0, 4, "2")
    (f,) = tasklog.failed_task_report(lines(spark)).collect()
    assert (f.failed, f.retried, f.reasons) == (1, 1, ["ExceptionFailure"])
    load = {r.executor_id: (r.tasks, r.busy_ms) for r in tasklog.executor_load_report(lines(spark)).collect()}
    assert load == {"1": (3, 40), "2": (2, 420)}


def test_idle_time_counts_overlapping_tasks_once(spark):
    events = [
        json.dumps({"Event": "SparkListenerExecutorAdded", "Timestamp": 0, "Executor ID": "1"}),
        json.dumps({"Event": "SparkListenerExecutorAdded", "Timestamp": 50, "Executor ID": "3"}),
        _task(0, 1, 10, 30), _task(0, 2, 20, 25), _task(0, 3, 28, 40, reason="ExceptionFailure"), _task(0, 4, 60, 70),
        _task(0, 5, 5, 15, executor="2"), _task(0, 6, 5, 15, executor="2"),
    ]

    def report(more):
        rows = [(PATH, i, e) for i, e in enumerate(events + more)]
        return [tuple(r) for r in tasklog.executor_idle_report(spark.createDataFrame(rows[::-1], "log_path string, line_no long, line string")).collect()]

    # Executor 1 works from 10 to 40 and from 60 to 70, executor 2 from 5 to 15, executor 3 never.
    assert report([]) == [("app-1", 3, 70 + 65 + 20, 50, 1 - 50 / 155)]
    assert report([json.dumps({"Event": "SparkListenerApplicationEnd", "Timestamp": 100})]) == [("app-1", 3, 100 + 95 + 50, 50, 1 - 50 / 245)]


def test_app_summary_of_a_cut_off_log(spark):
    (a,) = tasklog.app_run_summary(lines(spark)).collect()
    assert (a.app_name, a.salt, a.run_date, a.started_ms, a.ended_ms) == ("daily-agg-salt16-2026-06-01", 16, "2026-06-01", 100, None)
    assert (a.stages, a.tasks, a.complete) == (1, 5, False)
