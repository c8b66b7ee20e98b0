"""Hand-worked cases of events and files that arrive again, of weekly trends and of replayed runs."""

import datetime
import heapq
import json
import random

from daybatch.operators import aggregate, resends, tasklog

ROWS = "file_path string, dt string, event_id string, category string, amount string"
LISTING = "file_path string, file_name string, dt string, header string, size_bytes long, landed_at timestamp_ntz"


def at(hour):
    return datetime.datetime(2026, 6, 2, hour)


def listing(spark, landed):
    rows = [(f, f"{f}.csv", dt, "event_id,category,amount", 10, at(hour)) for f, dt, hour in landed]
    return spark.createDataFrame(rows, LISTING)


def test_versions_follow_arrivals_and_may_come_back(spark):
    files = listing(spark, [("f1", "d", 1), ("f2", "d", 2), ("f3", "d", 3), ("f4", "d", 3), ("f5", "d", 4)])
    rows = [
        ("f1", "d", "e", "a", "1"), ("f1", "d", "e", "a", "1"), ("f2", "d", "e", "a", "1"),  # the same state again
        ("f3", "d", "e", None, "1"), ("f4", "d", "e", "b", None),  # at one moment: the least category counts
        ("f5", "d", "e", "a", "1"), ("f1", "d", None, "a", "1"), ("f9", "d", "u", "a", "1"),
    ]
    out = resends.event_version_history(spark.createDataFrame(rows, ROWS), files)
    assert sorted(map(tuple, out.collect())) == [
        ("e", 1, "a", "1", at(1), at(3)), ("e", 2, "b", None, at(3), at(4)), ("e", 3, "a", "1", at(4), None)
    ]
    assert resends.event_version_history(spark.createDataFrame([], ROWS), files).collect() == []


def test_a_late_copy_moves_its_event(spark):
    files = listing(spark, [("f1", "d1", 1), ("f2", "d1", 5), ("f3", "d2", 1), ("f4", "d2", 5), ("f5", "d3", 5)])
    markers = spark.createDataFrame([("d1", at(2)), ("d1", at(3)), ("d2", at(3))], "run_date string, written_at timestamp_ntz")
    rows = [
        ("f1", "d1", "e", "b", "2"), ("f1", "d1", "g", "c", "x"), ("f2", "d1", "e", "a", "3"), ("f2", "d1", "h", None, "4"),
        ("f3", "d2", "e", "b", "2"),  # the late file of this date has no rows
        ("f5", "d3", "e", "b", "2"),  # never published
    ]
    out = resends.late_data_impact(spark.createDataFrame(rows, ROWS), files, markers)
    assert {r.category: tuple(r)[2:] for r in out.collect()} == {
        "a": (0, None, 1, 3.0), "b": (1, 2.0, 0, None), "c": (1, None, 1, None), None: (0, None, 1, 4.0)
    }
    assert {r.run_date for r in out.collect()} == {"d1"}


def test_redelivered_files_against_sets(spark):
    rng = random.Random(5)
    held = {f"f{i}": {rng.choice("abcdefghijkl") for _ in range(rng.randint(1, 8))} for i in range(12)}
    held["f7"] = held["f3"]
    order = {f: (at(rng.randint(1, 4)), f) for f in held}
    files = listing(spark, [(f, "d", order[f][0].hour) for f in held])
    rows = [(f, "d", e, "a", "1") for f, ids in held.items() for e in sorted(ids) * 2] + [("f0", "d", None, "a", "1"), ("f99", "d", None, "a", "1")]
    want = {}
    for f, ids in held.items():
        earlier = [g for g in held if order[g] < order[f] and held[g] & ids]
        resent = len(ids & set().union(*(held[g] for g in earlier)))
        source = min(earlier, key=lambda g: (-len(held[g] & ids), order[g]), default=None)
        want[f] = (len(ids), resent, resent / len(ids), source, len(held[source] & ids) if source else 0)
    out = resends.redelivered_files(spark.createDataFrame(rows, ROWS), files).collect()
    assert {r.file_path: tuple(r)[1:] for r in out} == want
    assert sum(r.ids - r.resent_ids for r in out) == len(set().union(*held.values()))


def test_weekly_trend_averages_over_published_days(spark):
    rows = [
        ("a", 4, "2026-06-01"), ("a", 8, "2026-06-07"), ("b", 2, "2026-06-07"),  # Monday and Sunday of one week
        ("a", 9, "2026-06-08"), (None, 1, "2026-06-08"), ("a", 5, "2026-06-22"), ("a", 100, "2026-6-9"), ("a", 100, "2026-02-30"),
    ]
    out = aggregate.weekly_category_trend(spark.createDataFrame(rows, "category string, cnt long, run_date string"))
    assert {(r.week, r.category): tuple(r)[2:] for r in out.collect()} == {
        ("2026-06-01", "a"): (2, 12, 6.0, None, None), ("2026-06-01", "b"): (2, 2, 1.0, None, None),
        ("2026-06-08", "a"): (1, 9, 9.0, 6.0, 1.5), ("2026-06-08", "b"): (1, 0, 0.0, 1.0, 0.0), ("2026-06-08", None): (1, 1, 1.0, 0.0, None),
        ("2026-06-22", "a"): (1, 5, 5.0, None, None),
    }


def test_replay_equals_a_heap_of_cores(spark):
    rng = random.Random(3)
    stages = {s: [(i, rng.choice([0, 1, 5, 40])) for i in range(n)] for s, n in enumerate((1, 7, 60))}
    lines = [
        json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": s, "Stage Attempt ID": 0, "Task Info": {"Task ID": i, "Attempt": 0, "Launch Time": 100, "Finish Time": 100 + ms, "Executor ID": "1"}})
        for s, tasks in stages.items() for i, ms in tasks
    ]
    rng.shuffle(lines)
    rows = [("logs/eventlog_v2_app/events_1_app", i, line) for i, line in enumerate(lines)]
    out = tasklog.replay_run_sizes(spark.createDataFrame(rows, "log_path string, line_no long, line string"), (1, 3, 40)).collect()

    def length(tasks, cores):
        free = [0] * cores
        for _, ms in tasks:
            heapq.heappush(free, heapq.heappop(free) + ms)
        return max(free)

    busy = sum(ms for tasks in stages.values() for _, ms in tasks)
    assert {r.executors: r.est_ms for r in out} == {n: sum(length(t, 2 * n) for t in stages.values()) for n in (1, 3, 40)}
    for r in out:
        assert r.floor_ms == sum(max(ms for _, ms in t) for t in stages.values()) <= r.est_ms
        assert r.core_use == busy / (2 * r.executors * r.est_ms) <= 1
