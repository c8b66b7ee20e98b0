"""The quality gate, schema checks, fingerprints and table comparison."""

import pytest
from pyspark.sql import functions as F

from daybatch.operators import quality
from daybatch.schemas import AGG_SCHEMA


def agg(spark, rows):
    return spark.createDataFrame(rows, AGG_SCHEMA)


def verdict(spark, rows, date="2026-06-01", threshold=0.0):
    return quality.validate_date(spark, agg(spark, rows), date, threshold).first()


def test_gate_passes(spark):
    r = verdict(spark, [("books", 2, 15.5, "2026-06-01"), ("music", 2, 10.0, "2026-06-01")])
    assert (r.rows, r.null_rate, r.passed, r.failed_check) == (2, 0.0, True, None)
    quality.raise_if_failed(r)


def test_gate_rejects_zero_rows(spark):
    r = verdict(spark, [])
    assert (r.rows, r.null_rate, r.failed_check) == (0, None, "zero_rows")
    with pytest.raises(ValueError, match="zero rows"):
        quality.raise_if_failed(r)


def test_gate_rejects_null_key(spark):
    r = verdict(spark, [(None, 1, 1.0, "2026-06-01")])
    with pytest.raises(ValueError, match="null rate"):
        quality.raise_if_failed(r)


def test_threshold_equality_passes(spark):
    rows = [("books", 2, 4.0, "d"), ("games", 1, None, "d"), ("music", 1, 1.0, "d"), (None, 1, 2.5, "d")]
    assert verdict(spark, rows, "d", 0.25).passed
    assert not verdict(spark, rows, "d", 0.24).passed
    (r,) = quality.null_rates(agg(spark, rows), 0.25).collect()
    assert (r.null_rate, r.event_null_rate, r.passed) == (0.25, 0.2, True)


def test_missing_columns_fail_first_with_sorted_names(spark):
    df = agg(spark, [("a", 1, 1.0, "d")]).drop("total", "cnt")
    with pytest.raises(quality.QualityError, match=r"\['cnt', 'total'\]"):
        quality.require_columns(df)
    r = quality.gate_report(spark, df, spark.createDataFrame([("d",)], "run_date string")).first()
    assert r.failed_check == "missing_columns"
    rep = {x.column_name: (x.present, x.type_ok) for x in quality.check_columns(spark, df).collect()}
    assert rep["total"] == (False, False) and rep["category"] == (True, True)


def test_check_columns_reports_type_mismatch(spark):
    df = agg(spark, [("a", 1, 1.0, "d")]).withColumn("cnt", F.col("cnt").cast("int")).withColumn("extra", F.lit(1))
    rep = {x.column_name: (x.actual_type, x.type_ok) for x in quality.check_columns(spark, df).collect()}
    assert rep["cnt"] == ("int", False)
    assert "extra" not in rep


def _digest(spark, rows, schema="a string, b string, run_date string"):
    return quality.fingerprint(spark.createDataFrame(rows, schema)).first().digest


def test_fingerprint_properties(spark):
    base = [("x", "y", "d"), ("p", "q", "d")]
    assert _digest(spark, base) == _digest(spark, list(reversed(base)))
    assert _digest(spark, base) != _digest(spark, base + [base[0]])
    assert _digest(spark, [("ab", "c", "d")]) != _digest(spark, [("a", "bc", "d")])
    assert _digest(spark, [(None, "c", "d")]) != _digest(spark, [("", "c", "d")])
    assert _digest(spark, [("x", "y", "d")]) != _digest(spark, [("x", "z", "d")])
    df = spark.createDataFrame(base * 50, "a string, b string, run_date string")
    assert quality.fingerprint(df.repartition(1)).first() == quality.fingerprint(df.repartition(9)).first()


def test_compare_tables_counts_multiset_differences(spark):
    nan = float("nan")
    left = agg(spark, [("a", 1, nan, "d"), ("a", 1, nan, "d"), ("b", 2, 1.0, "d"), (None, 1, None, "e")])
    right = agg(spark, [("a", 1, nan, "d"), ("b", 2, 1.0, "d"), ("c", 1, 1.0, "d"), (None, 1, None, "e")])
    out = {r.run_date: tuple(r)[1:] for r in quality.compare_tables(left, right).collect()}
    assert out["d"] == (3, 3, 1, 1, False)
    assert out["e"] == (1, 1, 0, 0, True)


def test_quarantine_each_row_lands_once(spark):
    rows = [("f", "d", "e1", "a", x) for x in ["1.00", " 2", "NaN", "oops", None, "1.2.3", "-3.5", "$4.00", "12,50"]]
    df = spark.createDataFrame(rows, "file_path string, dt string, event_id string, category string, amount string")
    clean, bad = quality.quarantine_split(df)
    reasons = sorted((r.amount, r.reason) for r in bad.collect())
    assert reasons == [("$4.00", "unparseable"), ("1.2.3", "unparseable"), ("12,50", "unparseable"), ("NaN", "nan"), ("oops", "unparseable")]
    assert sorted(r.amount for r in clean.collect() if r.amount is not None) == [-3.5, 1.0, 2.0]
    assert clean.count() + bad.count() == df.count()


def test_category_variants(spark):
    # Made-up categories: composed and decomposed e-acute, case and blank variants.
    cats = ["électronique", "électronique", "Books", "books ", "\tbooks", "music"]
    df = spark.createDataFrame([(c,) for c in cats] + [(None,)], "category string")
    out = {r.norm: (r.variants, r.rows) for r in quality.category_variants(df).collect()}
    assert out["books"] == (sorted(["Books", "books ", "\tbooks"]), 3)
    assert out["électronique"][1] == 2
    assert "music" not in out
