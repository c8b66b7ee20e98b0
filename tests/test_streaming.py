"""Streaming jobs: restarts from the checkpoint give the batch result, with no file twice."""

import datetime
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybatch.operators import aggregate, dedup, tasklog
from daybatch.schemas import LISTING_SCHEMA, MARKER_SCHEMA
from daybatch.streaming import daily_totals, late_alerts, raw_ingest, skew_monitor

ROWS = "file_path string, dt string, event_id string, category string, amount string, channel string"


def _rows(spark):
    # Made-up raw rows: a late file for an earlier date, a conflicting copy and a null id.
    return [
        spark.createDataFrame([("f1", "2026-06-01", "e1", "b", "2", None), ("f1", "2026-06-01", None, "a", "1", None)], ROWS),
        spark.createDataFrame([("f2", "2026-06-02", "e1", "a", "5", None), ("f2", "2026-06-02", "e2", "a", "NaN", None)], ROWS),
        spark.createDataFrame([("f3", "2026-06-01", "e1", "a", "9", None), ("f3", "2026-06-01", None, "a", "0", None)], ROWS),
    ]


def test_daily_totals_survive_restarts(spark, lake):
    waves = _rows(spark)
    src, state, res, ckpt = (os.path.join(lake, p) for p in ("in", "state", "res", "ckpt"))
    for i, w in enumerate(waves):
        w.write.parquet(f"{src}/wave-{i}")
        daily_totals.start(spark, f"{src}/*", state, res, ckpt).awaitTermination()
    daily_totals.start(spark, f"{src}/*", state, res, ckpt).awaitTermination()
    got = sorted(repr(tuple(r)) for r in daily_totals.read_results(spark, res).collect())
    allrows = waves[0].unionByName(waves[1]).unionByName(waves[2])
    want = sorted(repr(tuple(r)) for r in aggregate.daily_aggregate_all_dates(allrows).collect())
    assert got == want


def test_daily_totals_replayed_batch_counts_once(spark, lake):
    waves = _rows(spark)
    state, res = os.path.join(lake, "state"), os.path.join(lake, "res")
    for i, w in enumerate(waves):
        daily_totals._update(spark, w, i, state, res)
    daily_totals._update(spark, waves[2], 2, state, res)
    daily_totals._update(spark, waves[1], 1, state, res)
    got = sorted(repr(tuple(r)) for r in daily_totals.read_results(spark, res).collect())
    allrows = waves[0].unionByName(waves[1]).unionByName(waves[2])
    want = sorted(repr(tuple(r)) for r in aggregate.daily_aggregate_all_dates(allrows).collect())
    assert got == want


def test_daily_totals_compare_only_dates_with_an_earlier_batch_again(spark, lake, monkeypatch):
    compared = []

    def counted(df, keys):
        compared.append(df.count())
        return dedup.dedup_by_key(df, keys)

    monkeypatch.setattr(daily_totals, "dedup_by_key", counted)
    for i, wave in enumerate(_rows(spark)):
        daily_totals._update(spark, wave, i, f"{lake}/state", f"{lake}/res")
    # Each batch's own rows, then the stored rows of dates that an earlier batch has too: only the last batch's date.
    assert compared == [2, 0, 2, 0, 2, 4]


def test_raw_ingest_writes_each_file_once_and_rejects_drift(spark, lake):
    waves = _rows(spark)
    listing = spark.createDataFrame(
        [("f1", "2026-06-01", "f1.csv", "event_id,category,amount", 10), ("f2", "2026-06-02", "f2.csv", "category,event_id,amount", 10), ("f3", "2026-06-01", "f3.csv", "EVENT_ID,category,amount", 10)],
        "file_path string, dt string, file_name string, header string, size_bytes long",
    )
    src, table, rejects, ckpt = (os.path.join(lake, p) for p in ("in", "t", "rej", "ckpt"))
    for i, w in enumerate(waves):
        w.write.parquet(f"{src}/wave-{i}")
        raw_ingest.start(spark, f"{src}/*", listing, table, rejects, ckpt).awaitTermination()
        raw_ingest.start(spark, f"{src}/*", listing, table, rejects, ckpt).awaitTermination()
    out = raw_ingest.read_table(spark, table)
    assert sorted(r.file_path for r in out.collect()) == ["f1", "f1", "f3", "f3"]
    assert [(r.file_path, r.verdict) for r in raw_ingest.read_rejects(spark, rejects).collect()] == [("f2", "order")]


def _task_end(stage, task, duration):
    info = {"Task ID": task, "Launch Time": 0, "Finish Time": duration}
    return json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0, "Task Info": info})


def test_skew_monitor_equals_batch_report(spark, lake):
    # Made-up event-log lines, the last one cut off mid-JSON.
    lines = [("eventlog_v2_a/x", i + 1, _task_end(i % 2, i, 10 * (i + 1))) for i in range(9)]
    lines.append(("eventlog_v2_a/x", 10, '{"Event": "Spark'))
    df = spark.createDataFrame(lines, "log_path string, line_no long, line string")
    src, res, ckpt = (os.path.join(lake, p) for p in ("in", "res", "ckpt"))
    for i, part in enumerate((df.where(F.col("line_no") <= 4), df.where(F.col("line_no") > 4))):
        part.write.parquet(f"{src}/wave-{i}")
        skew_monitor.start(spark, f"{src}/*", res, ckpt).awaitTermination()
    got = sorted(repr(tuple(r)) for r in skew_monitor.read_results(spark, res).collect())
    want = sorted(repr(tuple(r)) for r in tasklog.task_skew_report(df).collect())
    assert got == want


def test_daily_totals_stay_exact_after_a_large_amount_is_replaced(spark, lake):
    first = spark.createDataFrame([("f1", "2026-06-01", "e1", "a", "100000000000000000", None), ("f1", "2026-06-01", "e2", "a", "0.5", None)], ROWS)
    second = spark.createDataFrame([("f2", "2026-06-01", "e1", "a", "1", None)], ROWS)
    for i, wave in enumerate((first, second)):
        daily_totals._update(spark, wave, i, f"{lake}/state", f"{lake}/res")
    assert [tuple(r) for r in daily_totals.read_results(spark, f"{lake}/res").collect()] == [("a", 2, 1.5, "2026-06-01")]


def test_raw_ingest_takes_up_a_file_that_is_listed_late(spark, lake):
    schema = "file_path string, dt string, file_name string, header string, size_bytes long"
    late = spark.createDataFrame([("f1", "2026-06-01", "f1.csv", "event_id,category,amount", 10), ("f9", "2026-06-01", "f9.csv", None, 10)], schema)
    args = (f"{lake}/t", f"{lake}/rej", f"{lake}/ckpt")
    _rows(spark)[0].write.parquet(f"{lake}/in/wave-0")
    with pytest.raises(StreamingQueryException, match="not in the listing: f1"):
        raw_ingest.start(spark, f"{lake}/in/*", late.where("file_path = 'f9'"), *args).awaitTermination()
    for _ in range(2):
        raw_ingest.start(spark, f"{lake}/in/*", late, *args).awaitTermination()
    assert [r.file_path for r in raw_ingest.read_table(spark, args[0]).collect()] == ["f1", "f1"]
    # A rejected file is recorded although it has no rows.
    assert [(r.file_path, r.verdict) for r in raw_ingest.read_rejects(spark, args[1]).collect()] == [("f9", "missing")]


def test_a_rejected_file_is_recorded_although_no_rows_follow(spark, lake):
    schema = "file_path string, dt string, file_name string, header string, size_bytes long"
    files = spark.createDataFrame([("f1", "2026-06-01", "f1.csv", "event_id,category,amount", 10), ("f9", "2026-06-01", "f9.csv", "category", 10)], schema)
    args = (f"{lake}/t", f"{lake}/rej", f"{lake}/ckpt")
    _rows(spark)[0].write.parquet(f"{lake}/in/wave-0")
    for known in (files.where("file_path = 'f1'"), files, files):
        raw_ingest.start(spark, f"{lake}/in/*", known, *args).awaitTermination()
    assert [(r.file_path, r.verdict) for r in raw_ingest.read_rejects(spark, args[1]).collect()] == [("f9", "missing")]


def test_late_alerts_count_files_landed_after_the_marker(spark, lake):
    def at(hour):
        return datetime.datetime(2026, 6, 2, hour)

    marked = spark.createDataFrame([("m", "2026-06-01", 0, 1, at(3))], MARKER_SCHEMA)
    waves = [
        [("a", "2026-06-01", "a.csv", "h", 10, 1, at(1)), ("b", "2026-06-01", "b.csv", "h", 20, 2, at(5))],
        [("c", "2026-06-01", "c.csv", "h", 30, 3, at(4)), ("d", "2026-06-01", "_d", None, 5, 4, at(6)), ("e", "2026-06-02", "e.csv", "h", 7, 5, at(9))],
    ]
    source, alerts, requests, ckpt = (os.path.join(lake, p) for p in ("in", "alerts", "requests", "ckpt"))
    for i, files in enumerate(waves):
        spark.createDataFrame(files, LISTING_SCHEMA).write.parquet(f"{source}/wave-{i}")
        late_alerts.start(spark, f"{source}/*", marked, alerts, requests, ckpt).awaitTermination()
    got = [tuple(r) for r in late_alerts.read_alerts(spark, alerts).collect()]
    assert got == [("2026-06-01", 2, 50, at(4), at(3))]
