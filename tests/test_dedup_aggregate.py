"""Dedup and aggregation: basic behaviours, edge cases and invariants."""

import math

import pytest
from pyspark.sql import functions as F

from daybatch.operators import aggregate, dedup

ROWS = "dt string, event_id string, category string, amount string"


def _by_cat(df):
    return {r.category: (r.cnt, r.total) for r in df.collect()}


def sample(spark):
    rows = [
        ("2026-06-01", "e1", "books", "10.0"),
        ("2026-06-01", "e2", "books", "5.5"),
        ("2026-06-01", "e3", "music", "3.0"),
        ("2026-06-01", "e1", "books", "10.0"),
        ("2026-06-01", "e4", "music", "7.0"),
    ]
    return spark.createDataFrame(rows, ROWS)


def edge_slice(spark):
    rows = [
        ("2026-06-02", "a1", "books", "4.0"),
        ("2026-06-02", "a1", "books", "9.0"),
        ("2026-06-02", "a2", "books", "oops"),
        ("2026-06-02", "a3", None, "2.5"),
        ("2026-06-02", None, "music", "1.0"),
        ("2026-06-02", None, "music", "6.0"),
        ("2026-06-02", "a4", "games", None),
    ]
    return spark.createDataFrame(rows, ROWS)


def test_dedup_then_count_and_sum(spark):
    out = aggregate.daily_aggregate(sample(spark), "2026-06-01")
    assert _by_cat(out) == {"books": (2, 15.5), "music": (2, 10.0)}
    assert {r.run_date for r in out.collect()} == {"2026-06-01"}


def test_repeatable(spark):
    df = aggregate.daily_aggregate(sample(spark), "2026-06-01")
    assert sorted(df.collect()) == sorted(df.collect())


def test_salted_equals_unsalted(spark):
    plain = _by_cat(aggregate.daily_aggregate(sample(spark), "2026-06-01"))
    for salt in (0, 1, 8, 16):
        salted = _by_cat(aggregate.daily_aggregate(sample(spark), "2026-06-01", salt))
        assert salted.keys() == plain.keys()
        for k, (cnt, total) in plain.items():
            assert salted[k][0] == cnt
            assert math.isclose(salted[k][1], total, rel_tol=1e-9)


def test_edge_slice_survivor_nulls_and_bad_numbers(spark):
    out = _by_cat(aggregate.daily_aggregate(edge_slice(spark), "2026-06-02"))
    assert out == {"books": (2, 4.0), "games": (1, None), "music": (1, 1.0), None: (1, 2.5)}


def test_nan_poisons_only_its_group(spark):
    rows = [("d", "x1", "a", "NaN"), ("d", "x2", "a", "1.00"), ("d", "x3", "b", " 2.50"), ("d", "x4", "b", "$4.00")]
    out = _by_cat(aggregate.daily_aggregate(spark.createDataFrame(rows, ROWS), "d"))
    assert out["a"][0] == 2 and math.isnan(out["a"][1])
    assert out["b"] == (2, 2.5)


def test_survivor_is_stable_under_order_and_partitioning(spark):
    rows = [("d", f"k{i % 5}", c, a) for i, (c, a) in enumerate([("z", "1"), ("b", "NaN"), ("b", "3"), (None, "0"), ("b", None)] * 4)]
    df = spark.createDataFrame(rows, ROWS)
    def rows_of(frame):
        return sorted(repr(tuple(r)) for r in dedup.dedup_raw(frame).collect())

    assert rows_of(df.repartition(1)) == rows_of(df.orderBy(F.rand(3)).repartition(7))


def test_survivor_rule_least_category_then_amount_nan_last(spark):
    rows = [("d", "k", "b", "NaN"), ("d", "k", "b", "5"), ("d", "k", None, "1"), ("d", "k", "c", "0")]
    (r,) = dedup.dedup_raw(spark.createDataFrame(rows, ROWS)).collect()
    assert (r.category, r.amount) == ("b", 5.0)


def test_same_id_on_two_dates_counts_on_both(spark):
    rows = [("d1", "e1", "a", "1"), ("d2", "e1", "a", "1"), ("d2", "e2", "a", "1")]
    out = {(r.run_date, r.category): r.cnt for r in aggregate.daily_aggregate_all_dates(spark.createDataFrame(rows, ROWS)).collect()}
    assert out == {("d1", "a"): 1, ("d2", "a"): 2}


def test_all_dates_equals_date_by_date(spark):
    df = sample(spark).unionByName(edge_slice(spark))
    together = sorted(repr(tuple(r)) for r in aggregate.daily_aggregate_all_dates(df).collect())
    apart = sorted(repr(tuple(r)) for d in ("2026-06-01", "2026-06-02") for r in aggregate.daily_aggregate(df, d).collect())
    assert together == apart


def test_exact_decimal_totals_skip_nan(spark):
    rows = [("d", "x1", "a", "NaN"), ("d", "x2", "a", "0.10"), ("d", "x3", "a", "0.20"), ("d", "x4", "b", "NaN")]
    out = {r.category: (r.cnt, r.total) for r in aggregate.exact_decimal_totals(spark.createDataFrame(rows, ROWS)).collect()}
    assert str(out["a"][1]) == "0.30" and out["a"][0] == 3
    assert out["b"] == (1, None)


def test_conflicting_and_cross_date_duplicates(spark):
    rows = [("d1", "e1", "a", "1"), ("d1", "e1", "a", "1"), ("d1", "e1", "b", "1"), ("d2", "e1", "a", "1"), (None, None, None, None)]
    df = spark.createDataFrame(rows, ROWS).where(F.col("dt").isNotNull())
    conf = sorted((r.category, r.copies) for r in dedup.conflicting_duplicates(df).collect())
    assert conf == [("a", 2), ("b", 1)]
    (x,) = dedup.cross_date_duplicates(df).collect()
    assert (x.dates, x.first_dt, x.last_dt, x.rows) == (2, "d1", "d2", 4)


def test_word_count_runbook_line(spark):
    lines = spark.createDataFrame([("hello hadoop hello yarn hello hdfs",)], "line string")
    out = {r["word"]: r["count"] for r in aggregate.word_count(lines).collect()}
    assert out == {"hadoop": 1, "hdfs": 1, "hello": 3, "yarn": 1}


def test_word_count_separators(spark):
    # Made-up lines: a no-break and an ideographic space stay inside words.
    lines = spark.createDataFrame([("  a\tb\x0cc\r",), ("a b a　b",), ("",), (" \t ",)], "line string")
    out = {r["word"]: r["count"] for r in aggregate.word_count(lines).collect()}
    assert out == {"a": 1, "b": 1, "c": 1, "a b": 1, "a　b": 1}


@pytest.mark.parametrize("find", [dedup.dedup_rows, dedup.cross_date_duplicates])
def test_duplicates_are_sought_after_one_shuffle(spark, find):
    rows = spark.range(3).selectExpr("string(id) as event_id", "string(id + 1) as dt")
    plan = find(rows)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below


def test_identical_rows_collapse_whatever_the_columns_are_called(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x"), (None, None)], "`a.b` int, `c d` string")
    got = dedup.dedup_rows(rows)
    assert got.columns == ["a.b", "c d"]
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()[1:]))
