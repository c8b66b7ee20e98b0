"""Skew: a generator of hot-key workloads and reports of key concentration.

Bucket counts for several salts come from one grouping: rows are counted per
(category, bucket of 64); since every tried salt divides 64, the bucket of a
salt s is that bucket modulo s, so each salt's profile is a re-aggregation of
a table of at most 64 rows per category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.operators.aggregate import salt_bucket

FINE_BUCKETS = 64


def generate_skewed(spark: SparkSession, rows: int, hot_fraction: float = 0.9, num_cold: int = 200) -> DataFrame:
    """``rows`` events with unique ids e<n>; a ``hot_fraction`` share is category 'hot'.

    The rest spread over cold_0 .. cold_<num_cold-1>; amounts are uniform on
    0 to 100 with two decimals. All of an event follows from one hash of its
    number, so the data do not depend on the partition count.
    """
    digest = F.xxhash64("id")

    def draw(below: int, part: int) -> F.Column:
        """An integer from 0 up to ``below``, from the part-th 21 bits of the hash."""
        bits = F.shiftrightunsigned(digest, 21 * part).bitwiseAND(F.lit((1 << 21) - 1))
        return F.shiftright(bits * below, 21)

    hot = draw(1_000_000, 0) < round(hot_fraction * 1_000_000)
    return spark.range(rows).select(
        F.format_string("e%d", "id").alias("event_id"),
        F.when(hot, "hot").otherwise(F.format_string("cold_%d", draw(num_cold, 1))).alias("category"),
        (draw(10_001, 2) / 100).alias("amount"),
    )


def _fine_counts(kept: DataFrame, key: str = "event_id", group: str = "category") -> DataFrame:
    return kept.groupBy(group, salt_bucket(key, FINE_BUCKETS).alias("_b64")).agg(F.count(F.lit(1)).alias("_n"))


def bucket_profile(kept: DataFrame, salts: Sequence[int]) -> DataFrame:
    """Per salt: rows per non-empty (category, bucket), for salts dividing 64."""
    for s in salts:
        if FINE_BUCKETS % s:
            raise ValueError(f"salt {s} must divide {FINE_BUCKETS}")
    fine = _fine_counts(kept)
    salt_col = F.explode(F.array(*[F.lit(int(s)) for s in salts])).alias("salt")
    return (
        fine.select("category", "_b64", "_n", salt_col)
        .groupBy("salt", "category", F.pmod(F.col("_b64"), F.col("salt")).alias("bucket"))
        .agg(F.sum("_n").alias("rows"))
    )


def salting_report(kept: DataFrame, salts: Sequence[int] = (1, 8, 16)) -> DataFrame:
    """Per salt: buckets, largest and median bucket, their ratio, the largest bucket's share."""
    buckets = bucket_profile(kept, salts)
    return (
        buckets.groupBy("salt")
        .agg(
            F.count(F.lit(1)).alias("buckets"),
            F.max("rows").alias("max_bucket"),
            F.median("rows").cast("double").alias("median_bucket"),
            F.sum("rows").alias("_rows"),
        )
        .select(
            F.col("salt").cast("int").alias("salt"),
            "buckets",
            F.col("max_bucket").cast("long").alias("max_bucket"),
            "median_bucket",
            (F.col("max_bucket") / F.col("median_bucket")).alias("ratio"),
            (F.col("max_bucket") / F.col("_rows")).alias("max_share"),
        )
    )


def choose_salt(
    kept: DataFrame, run_date: str, tasks: int = 200, salts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64)
) -> DataFrame:
    """The smallest salt whose largest bucket holds at most twice an even share of ``tasks``."""
    buckets = bucket_profile(kept, salts)
    per_salt = buckets.groupBy("salt").agg(F.max("rows").alias("max_bucket"), F.sum("rows").alias("rows"))
    limit = F.col("rows") * F.lit(2.0 / tasks)
    summary = per_salt.agg(
        F.max("rows").alias("rows"),
        F.min(F.when(F.col("max_bucket") <= limit, F.struct("salt", "max_bucket"))).alias("_pick"),
    )
    return summary.select(
        F.lit(run_date).alias("run_date"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("_pick.salt").cast("int").alias("salt"),
        F.col("_pick.max_bucket").cast("long").alias("max_bucket"),
    )


def hot_key_profile(rows: DataFrame) -> DataFrame:
    """Per date: rows, categories, the top category with its rows and share, the runner-up's rows.

    The top category is the minimum of (-rows, null flag, category) per date,
    which orders by rows descending, then code points with null last; the
    runner-up is the largest count among the other categories. Both are
    aggregations with a partial step, so no date's categories are sorted in
    one task however many there are.
    """
    per_cat = rows.groupBy("dt", "category").agg(F.count(F.lit(1)).alias("n"))
    top = per_cat.groupBy("dt").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("categories"),
        F.min(
            F.struct((-F.col("n")).alias("neg"), F.col("category").isNull().alias("is_null"), F.col("category").alias("c"))
        ).alias("_top"),
    )
    is_top = per_cat["category"].eqNullSafe(F.col("_top.c"))
    runner_up = (
        per_cat.join(top.select("dt", "_top"), "dt")
        .where(~is_top)
        .groupBy("dt")
        .agg(F.max("n").alias("second_rows"))
    )
    return top.join(runner_up, "dt", "left").select(
        "dt",
        "rows",
        "categories",
        F.col("_top.c").alias("top_category"),
        (-F.col("_top.neg")).alias("top_rows"),
        ((-F.col("_top.neg")) / F.col("rows")).alias("top_share"),
        F.coalesce("second_rows", F.lit(0)).cast("long").alias("second_rows"),
    )


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int, row_key: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``row_key`` (columns that identify a row, such as its source file and
    row index) the draw is a hash of seed and key, so the same seed gives the
    same sample whatever the partitioning; without it Spark's seeded sampler
    is used, which repeats only for the same input splits.
    """
    if not row_key:
        return rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.where(draw < F.lit(fraction))


def sampled_category_shares(
    rows: DataFrame, fraction: float = 0.01, seed: int = 7, row_key: Sequence[str] | None = None
) -> DataFrame:
    """Category shares per date estimated from an independent per-row Bernoulli sample."""
    sample = bernoulli_sample(rows, fraction, seed, row_key)
    per_cat = sample.groupBy("dt", "category").agg(F.count(F.lit(1)).alias("sample_rows"))
    per_date = Window.partitionBy("dt")
    return per_cat.withColumn("est_share", F.col("sample_rows") / F.sum("sample_rows").over(per_date))


# Categories a date's frequency summary tracks: a count is off by less than a thousandth of the date's rows.
TRACKED_KEYS = 10_000


def approx_hot_keys(rows: DataFrame, share: float = 0.01, tracked: int = TRACKED_KEYS) -> DataFrame:
    """Categories holding more than ``share`` of their date's rows, from a frequency summary.

    Only summaries of at most ``tracked`` categories are shuffled. They never
    underestimate a count, so every category above ``share`` appears, and at
    most 1 / share can.
    """
    summary = rows.groupBy("dt").agg(
        F.expr(f"approx_top_k(category, {min(tracked, int(2 / share))}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    found = summary.select("dt", "_total", F.explode("_top").alias("_key"))
    return found.where(F.col("_key.count") > F.col("_total") * F.lit(share)).select(
        "dt",
        F.col("_key.item").alias("category"),
        F.col("_key.count").alias("est_rows"),
        (F.col("_key.count") / F.col("_total")).alias("est_share"),
    )


# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2 ** 14) = 0.8%.
HLL_LG_K = 14


def approx_distinct_events(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ids per (dt, category) from mergeable HLL sketches.

    Each task builds one sketch per group and only sketches are shuffled,
    never ids. The sketch keeps an exact list of hashed ids while a group is
    small and switches to registers only when it grows, so small groups are
    counted exactly and large ones within the sketch's error. It is fed hashes,
    as it passes over empty text.
    """
    return (
        rows.groupBy("dt", "category")
        .agg(F.hll_sketch_agg(F.when(F.col("event_id").isNotNull(), F.xxhash64("event_id")), lg_k).alias("_sketch"), F.count("event_id").alias("_ids"))
        .where(F.col("_ids") > 0)
        .select("dt", "category", F.hll_sketch_estimate("_sketch").alias("approx_ids"))
    )


def approx_amount_quantiles(kept: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles and 99th percentile of amounts per category from mergeable quantile sketches."""
    vals = kept.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = vals.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "category",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )
