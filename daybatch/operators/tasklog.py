"""Reports from Spark event logs: task skew, failures, executor load, app runs.

Event-log lines are parsed once into typed columns; each report is a grouped
aggregation over task-end events. Exact medians use Spark's ``median``
(linear interpolation, so an even count averages the two middle values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybatch.functions.logs import app_id_from_path, parse_event

TASK_END = "SparkListenerTaskEnd"


def parsed_events(lines: DataFrame) -> DataFrame:
    """One row per line that parses as JSON: app id, event name and the used fields."""
    e = parse_event("line")
    return (
        lines.select(app_id_from_path("log_path").alias("app_id"), "log_path", "line_no", e.alias("e"))
        .where(F.col("e").isNotNull() & F.col("e._corrupt").isNull())
        .select("app_id", "log_path", "line_no", "e.*")
    )


def task_ends(lines: DataFrame) -> DataFrame:
    """Task-end events with duration and shuffle read, one row per event."""
    ev = parsed_events(lines).where(F.col("Event") == TASK_END)
    info = F.col("Task Info")
    read = F.col("Task Metrics.Shuffle Read Metrics")
    return ev.select(
        "app_id",
        F.col("Stage ID").alias("stage_id"),
        F.col("Stage Attempt ID").alias("stage_attempt"),
        info["Task ID"].alias("task_id"),
        info["Attempt"].alias("attempt"),
        info["Executor ID"].alias("executor_id"),
        (info["Finish Time"] - info["Launch Time"]).alias("duration_ms"),
        (read["Remote Bytes Read"] + read["Local Bytes Read"]).alias("shuffle_read"),
        F.col("Task End Reason.Reason").alias("reason"),
    )


def skew_from_tasks(tasks: DataFrame, *more: Column) -> DataFrame:
    """Per stage attempt: tasks, max and median of duration and shuffle read, and their ratios.

    ``more`` aggregates, one column each, are computed in the same pass and come last.
    """
    agg = tasks.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max("duration_ms").alias("max_ms"),
        F.median("duration_ms").cast("double").alias("median_ms"),
        F.max("shuffle_read").alias("max_read"),
        F.median("shuffle_read").cast("double").alias("median_read"),
        *more,
    )
    return agg.select(
        "app_id",
        "stage_id",
        "stage_attempt",
        "tasks",
        "max_ms",
        "median_ms",
        F.when(F.col("median_ms") != 0, F.col("max_ms") / F.col("median_ms")).alias("duration_ratio"),
        "max_read",
        "median_read",
        F.when(F.col("median_read") != 0, F.col("max_read") / F.col("median_read")).alias("read_ratio"),
        *agg.columns[8:],
    )


def task_skew_report(lines: DataFrame) -> DataFrame:
    return skew_from_tasks(task_ends(lines))


def straggler_stages(lines: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Stages whose longest task exceeds ``threshold`` times the median, with that task and executor."""
    order = F.struct((-F.col("duration_ms")).alias("negated"), "task_id", "executor_id")
    skew = skew_from_tasks(task_ends(lines), F.min(order).alias("longest"))
    return skew.where(F.col("duration_ratio") > F.lit(threshold)).select(
        "app_id",
        "stage_id",
        "stage_attempt",
        "duration_ratio",
        F.col("longest.task_id").alias("straggler_task"),
        F.col("longest.executor_id").alias("straggler_executor"),
    )


def failed_task_report(lines: DataFrame) -> DataFrame:
    """Per stage attempt with a failure: failed task-end events, retried attempts, failure reasons."""
    tasks = task_ends(lines)
    failed = F.col("reason") != F.lit("Success")
    agg = tasks.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("attempt") > 0).alias("retried"),
        F.array_sort(F.collect_set(F.when(failed, F.col("reason")))).alias("reasons"),
    )
    return agg.where(F.col("failed") > 0)


def executor_load_report(lines: DataFrame) -> DataFrame:
    """Per app and executor: tasks, busy time, shuffle read and the share of the app's busy time."""
    tasks = task_ends(lines)
    per_exec = tasks.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("duration_ms").alias("busy_ms"),
        F.sum("shuffle_read").alias("shuffle_read"),
    )
    app_busy = F.sum("busy_ms").over(Window.partitionBy("app_id"))
    return per_exec.withColumn("busy_share", F.when(app_busy != 0, F.col("busy_ms") / app_busy))


def executor_idle_report(lines: DataFrame) -> DataFrame:
    """Per app: its executors, how long it held them, how long they ran tasks, and the share of idle time.

    An executor is held from when it was added, or its first task started,
    until the application's end, or the last moment that a log without one
    tells of. Overlapping tasks count once: a task adds the time after all
    tasks that started before it have finished.
    """
    info, event = F.col("Task Info"), F.col("Event")
    added, ended = event == "SparkListenerExecutorAdded", event == "SparkListenerApplicationEnd"
    spans = parsed_events(lines).where(added | ended | (event == TASK_END)).select(
        "app_id",
        F.when(added, F.col("Executor ID")).when(event == TASK_END, info["Executor ID"]).alias("executor_id"),
        F.when(event == TASK_END, info["Launch Time"]).otherwise(F.col("Timestamp")).alias("start"),
        F.when(event == TASK_END, info["Finish Time"]).otherwise(F.col("Timestamp")).alias("finish"),
        ended.alias("is_end"),
    )
    before = Window.partitionBy("app_id", "executor_id").orderBy("start", "finish").rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.greatest(F.col("start"), F.coalesce(F.max("finish").over(before), F.col("start")))
    per_executor = (
        spans.withColumn("active", F.greatest(F.col("finish") - busy_until, F.lit(0)))
        .groupBy("app_id", "executor_id")
        .agg(
            F.min("start").alias("start"), F.sum("active").alias("active"), F.max("finish").alias("finish"), F.max(F.when(F.col("is_end"), F.col("finish"))).alias("end")
        )
    )
    held = per_executor.groupBy("app_id").agg(
        F.count("executor_id").alias("executors"),
        (F.count("executor_id") * F.coalesce(F.max("end"), F.max("finish")) - F.sum(F.when(F.col("executor_id").isNotNull(), F.col("start")))).alias("held_ms"),
        F.sum(F.when(F.col("executor_id").isNotNull(), F.col("active"))).alias("active_ms"),
    )
    return held.where("executors > 0").withColumn("idle_share", F.when(F.col("held_ms") != 0, 1 - F.col("active_ms") / F.col("held_ms")))


def replay_run_sizes(
    lines: DataFrame, executors: Sequence[int] = (1, 2, 3, 4, 8, 16), cores: int = 2
) -> DataFrame:
    """Per app and number of executors: how long its tasks would have taken, and how busy the cores would be.

    Stage attempts run one after another. In each, tasks start in order of
    their id on the core that falls free first, so only the times at which the
    cores fall free matter, kept as a sorted array. The tasks of one stage
    attempt meet as an array of id and duration.
    """
    attempts = task_ends(lines).groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.array_sort(F.collect_list(F.struct("task_id", F.coalesce("duration_ms", F.lit(0)).alias("ms")))).alias("tasks"),
        F.max("duration_ms").alias("longest"),
        F.sum("duration_ms").alias("busy"),
    )
    sized = attempts.withColumn("executors", F.explode(F.array(*map(F.lit, executors))))

    def next_task(free: Column, task: Column) -> Column:
        return F.array_sort(F.concat(F.slice(free, 2, F.size(free)), F.array(free[0] + task["ms"])))

    all_free = F.array_repeat(F.lit(0).cast("long"), F.col("executors") * cores)
    length = F.aggregate("tasks", all_free, next_task, F.array_max)
    return (
        sized.groupBy("app_id", "executors")
        .agg(F.sum(length).alias("est_ms"), F.sum("longest").alias("floor_ms"), F.sum("busy").alias("busy"))
        .withColumn("core_use", F.when(F.col("est_ms") != 0, F.col("busy") / (F.col("executors") * cores * F.col("est_ms"))))
        .drop("busy")
    )


def app_run_summary(lines: DataFrame) -> DataFrame:
    """One row per log: app name, salt, logical date, start, end, stages, tasks, completeness."""
    ev = parsed_events(lines)
    stage_key = F.when(
        F.col("Event") == "SparkListenerStageCompleted",
        F.struct(F.col("Stage Info.Stage ID").alias("s"), F.col("Stage Info.Stage Attempt ID").alias("a")),
    )
    agg = ev.groupBy("log_path").agg(
        F.first("app_id").alias("app_id"),
        F.max(F.when(F.col("Event") == "SparkListenerApplicationStart", F.col("App Name"))).alias("app_name"),
        F.max(F.when(F.col("Event") == "SparkListenerApplicationStart", F.col("Timestamp"))).alias("started_ms"),
        F.max(F.when(F.col("Event") == "SparkListenerApplicationEnd", F.col("Timestamp"))).alias("ended_ms"),
        F.count_distinct(stage_key).alias("stages"),
        F.count_if(F.col("Event") == TASK_END).alias("tasks"),
        F.max(F.col("Event") == "SparkListenerApplicationEnd").alias("complete"),
    )
    salt = F.regexp_extract("app_name", r"^daily-agg-salt([0-9]+)-", 1)
    return agg.select(
        "app_id",
        "app_name",
        F.when(salt != "", salt.try_cast("int")).alias("salt"),
        F.when(F.length("app_name") >= 10, F.substring("app_name", -10, 10)).alias("run_date"),
        "started_ms",
        "ended_ms",
        "stages",
        "tasks",
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def salt_experiment_report(lines: DataFrame) -> DataFrame:
    """Salted and unsalted aggregation runs side by side: elapsed time and worst stage skew per app.

    Only applications named daily-agg-salt<N>-<date> are reported; comparing
    the rows of one run date across salts shows what salting changed.
    """
    apps = app_run_summary(lines).where(F.col("salt").isNotNull())
    worst = task_skew_report(lines).groupBy("app_id").agg(
        F.max("duration_ratio").alias("worst_duration_ratio"), F.max("read_ratio").alias("worst_read_ratio")
    )
    return apps.join(worst, "app_id", "left").select(
        "run_date",
        "salt",
        "app_id",
        (F.col("ended_ms") - F.col("started_ms")).alias("elapsed_ms"),
        "tasks",
        "worst_duration_ratio",
        "worst_read_ratio",
    )
