"""Skew reports and sketches against brute-force answers and their error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from daybatch.operators import skew
from daybatch.operators.aggregate import salt_bucket


def test_generator_distribution_and_independence_of_partitioning(spark):
    a = skew.generate_skewed(spark, 20000)
    rows = a.collect()
    assert len({r.event_id for r in rows}) == 20000
    share = sum(r.category == "hot" for r in rows) / len(rows)
    assert abs(share - 0.9) < 0.01
    assert all(0 <= r.amount <= 100 and round(r.amount, 2) == r.amount for r in rows)
    assert {r.category for r in rows if r.category != "hot"} <= {f"cold_{i}" for i in range(200)}
    b = spark.range(0, 20000, numPartitions=13).select("id")
    again = skew.generate_skewed(spark, 20000).join(b, F.concat(F.lit("e"), b["id"].cast("string")) == F.col("event_id"))
    assert sorted(tuple(r)[:3] for r in again.collect()) == sorted(tuple(r) for r in rows)


def _kept(spark, n=30000):
    return skew.generate_skewed(spark, n, 0.5, 20).select("event_id", "category", "amount")


def test_salting_report_matches_brute_force(spark):
    kept = _kept(spark)
    rows = kept.select("category", "event_id", salt_bucket("event_id", 8).alias("b8")).collect()
    rep = {r.salt: r for r in skew.salting_report(kept, (1, 8)).collect()}
    cats = Counter(r.category for r in rows)
    assert rep[1].buckets == len(cats) and rep[1].max_bucket == max(cats.values())
    buckets = Counter((r.category, r.b8) for r in rows)
    assert rep[8].buckets == len(buckets) and rep[8].max_bucket == max(buckets.values())
    vals = sorted(buckets.values())
    mid = len(vals) // 2
    median = vals[mid] if len(vals) % 2 else (vals[mid - 1] + vals[mid]) / 2
    assert rep[8].median_bucket == median
    assert abs(rep[8].max_bucket - max(cats.values()) / 8) <= 0.1 * max(cats.values()) / 8


def test_choose_salt_matches_brute_force(spark):
    kept = _kept(spark)
    salts = (1, 2, 4, 8, 16, 32, 64)
    rows = kept.select("category", *[salt_bucket("event_id", s).alias(f"b{s}") for s in salts]).collect()
    want = (None, None)
    for s in salts:
        biggest = max(Counter((r.category, r[f"b{s}"]) for r in rows).values())
        if biggest <= len(rows) / 100:
            want = (s, biggest)
            break
    (got,) = skew.choose_salt(kept, "2026-06-01").collect()
    assert (got.salt, got.max_bucket) == want
    assert got.rows == len(rows)


def _raw(spark, counts: dict, dt="2026-06-01"):
    rows = [(dt, f"{c}-{i}", c) for c, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "dt string, event_id string, category string").repartition(5)


def test_approx_hot_keys_bounds(spark):
    counts = {"hot": 5000, "warm": 150, "edge": 80, "cold": 30}
    counts.update({f"tail{i}": 10 for i in range(500)})
    df = _raw(spark, counts)
    n = sum(counts.values())
    out = {r.category: r.est_rows for r in skew.approx_hot_keys(df).collect()}
    for c, k in counts.items():
        if k > 0.01 * n:
            assert c in out
        if k < 0.005 * n:
            assert c not in out
    for c, est in out.items():
        assert abs(est - counts[c]) <= 0.005 * n


def test_approx_distinct_within_bound(spark):
    df = _raw(spark, {"a": 20000, "b": 300}).unionByName(_raw(spark, {"a": 100}))
    out = {r.category: r.approx_ids for r in skew.approx_distinct_events(df).collect()}
    assert abs(out["a"] - 20000) <= 0.06 * 20000
    assert abs(out["b"] - 300) <= 0.06 * 300


def test_quantiles_rank_bound(spark):
    vals = [float(i % 997) for i in range(20000)] + [float("nan"), None]
    df = spark.createDataFrame([("c", v) for v in vals], "category string, amount double")
    (r,) = skew.approx_amount_quantiles(df).collect()
    clean = sorted(v for v in vals if v is not None and not math.isnan(v))
    n = len(clean)
    assert r.n == n
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
        target = math.ceil(q * n)
        lo, hi = clean.index(got) + 1, n - clean[::-1].index(got)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_shares_are_reproducible_and_close(spark):
    df = _raw(spark, {"hot": 90000, "cold": 10000})
    a = {r.category: r.est_share for r in skew.sampled_category_shares(df, 0.01, 5).collect()}
    b = {r.category: r.est_share for r in skew.sampled_category_shares(df, 0.01, 5).collect()}
    assert a == b
    bound = 4 * math.sqrt(0.9 * 0.1 / (0.01 * 100000))
    assert abs(a["hot"] - 0.9) <= bound


def test_keyed_sample_ignores_partitioning(spark):
    df = _raw(spark, {"hot": 50000, "cold": 5000})
    keyed = df.select("dt", "category", "event_id")
    a = skew.bernoulli_sample(keyed.repartition(3), 0.01, 5, ["event_id"])
    b = skew.bernoulli_sample(keyed.repartition(11), 0.01, 5, ["event_id"])
    assert sorted(r.event_id for r in a.collect()) == sorted(r.event_id for r in b.collect())
    assert abs(a.count() - 550) <= 4 * math.sqrt(55000 * 0.01 * 0.99)


def test_hot_key_profile_ties_and_null(spark):
    rows = [("d", None)] * 3 + [("d", "b")] * 3 + [("d", "a")] * 3 + [("d", "z")]
    df = spark.createDataFrame(rows, "dt string, category string")
    (r,) = skew.hot_key_profile(df).collect()
    assert (r.rows, r.categories, r.top_category, r.top_rows, r.second_rows) == (10, 4, "a", 3, 3)
