"""The amount typing rule, visible-object test, ISO dates and the daily cut-off."""

import datetime
import decimal
import math

import pytest

from daybatch.functions import values
from daybatch.operators import aggregate, dedup, skew


def test_amount_rule(spark):
    cases = {
        "12.50": ("number", 12.5), " 12.50 ": ("number", 12.5), "-3": ("number", -3.0), "-0.0": ("number", -0.0),
        "NaN": ("nan", "nan"), " NaN": ("nan", "nan"), "nan": ("unparseable", None), "12.": ("unparseable", None),
        ".5": ("unparseable", None), "+5": ("unparseable", None), "1e5": ("unparseable", None),
        "\t5": ("unparseable", None), "12,50": ("unparseable", None), "$4.00": ("unparseable", None),
        "5\n": ("unparseable", None), "1.2.3": ("unparseable", None), "": ("unparseable", None), "null": ("unparseable", None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "amount string")
    out = df.select("amount", values.amount_kind("amount").alias("k"), values.amount_value("amount").alias("v")).collect()
    for r in out:
        if r.amount is None:
            assert (r.k, r.v) == (None, None)
            continue
        kind, value = cases[r.amount]
        assert r.k == kind, r.amount
        if value == "nan":
            assert math.isnan(r.v)
        else:
            assert r.v == value, r.amount


@pytest.mark.parametrize(
    "amounts, total",
    [
        (["0.005", "0.005"], "0.01"),
        (["1", "-0.005"], "1.00"),
        (["-1", "0.005"], "-1.00"),
        (["-1", "0.0051"], "-0.99"),
        (["-0.5", "0.25"], "-0.25"),
        (["1" + "0" * 29, "1.00"], "1" + "0" * 28 + "1.00"),
        (["NaN", "x"], None),
    ],
)
def test_exact_totals_keep_every_digit_and_round_only_the_sum(spark, amounts, total):
    rows = spark.createDataFrame([("d", str(i), "x", a) for i, a in enumerate(amounts)], "dt string, event_id string, category string, amount string")
    assert aggregate.exact_decimal_totals(rows).first().total == (total and decimal.Decimal(total))


def test_all_null_amounts_are_no_bad_amounts(spark):
    rows = spark.createDataFrame([("d", "a", "x", None)], "dt string, event_id string, category string, amount string")
    assert dedup.duplicate_report(rows).first().bad_amounts == 0


def test_an_empty_id_counts_as_an_id(spark):
    rows = spark.createDataFrame([("d", "x", ""), ("d", "x", None), ("d", "y", None)], "dt string, category string, event_id string")
    assert [tuple(r) for r in skew.approx_distinct_events(rows).collect()] == [("d", "x", 1)]


def test_a_resent_event_counts_once_a_month(spark):
    rows = [("2026-06-01", "e", "a", "1"), ("2026-06-02", "e", "b", "2"), ("2026-07-01", "e", "a", "4"), ("2026-06-02", None, "a", "8"), ("2026-06-03", None, "a", "16")]
    out = aggregate.monthly_category_totals(spark.createDataFrame(rows, "dt string, event_id string, category string, amount string"))
    assert {(r.month, r.category): (r.cnt, r.total, r.daily_cnt) for r in out.collect()} == {
        ("2026-06", "a"): (3, 25.0, 3), ("2026-06", "b"): (0, None, 1), ("2026-07", "a"): (1, 4.0, 1)
    }


def test_visibility_iso_dates_and_cutoff(spark):
    names = ["part-0.csv", "_SUCCESS", ".x.crc", "_temporary", "a_b", ""]
    got = [r.v for r in spark.createDataFrame([(n,) for n in names], "n string").select(values.is_visible("n").alias("v")).collect()]
    assert got == [True, False, False, False, True, True]
    dates = ["2025-10-05", "2025-10-5", "2025-02-30", "2024-02-29", "x"]
    got = [r.v for r in spark.createDataFrame([(d,) for d in dates], "d string").select(values.is_iso_date("d").alias("v")).collect()]
    assert got == [True, False, False, True, False]
    (c,) = spark.createDataFrame([("2025-12-31",)], "dt string").select(values.daily_cutoff("dt").alias("c")).collect()
    assert c.c == datetime.datetime(2026, 1, 1, 2, 0)
    assert spark.createDataFrame([("nope",)], "dt string").select(values.daily_cutoff("dt").alias("c")).first().c is None
