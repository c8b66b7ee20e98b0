"""Deduplication and duplicate diagnostics of raw rows.

The survivor of a business key is chosen by a stable rule, so reruns agree:
the least category, then the least amount value, categories in code-point
order, NaN after every number, nulls last. It is computed as the minimum of a
struct per key, which Spark aggregates partially before the shuffle: a hot
key (for example the one formed by all null ids) costs one row per map task
instead of one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybatch.functions.values import amount_kind, amount_value


def least_row(category: str, amount: str, *more: Column) -> Column:
    """A struct whose minimum is the survivor: fields ``c`` and ``a``, then ``more`` to break ties."""
    return F.struct(
        F.col(category).isNull().alias("c_null"),
        F.col(category).alias("c"),
        F.col(amount).isNull().alias("a_null"),
        F.col(amount).alias("a"),
        *more,
    )


def dedup_by_key(
    events: DataFrame,
    keys: Sequence[str] = ("dt", "event_id"),
    category: str = "category",
    amount: str = "amount",
) -> DataFrame:
    """Keep one row per key with the stable survivor rule.

    ``events`` carries typed amounts. All null ids of a date form one key,
    because grouping treats nulls as equal.
    """
    s = "_survivor"
    return (
        events.groupBy(*keys)
        .agg(F.min(least_row(category, amount)).alias(s))
        .select(*keys, F.col(f"{s}.c").alias(category), F.col(f"{s}.a").alias(amount))
    )


def dedup_raw(rows: DataFrame, keys: Sequence[str] = ("dt", "event_id")) -> DataFrame:
    """Dedup raw text rows after typing their amount."""
    typed = rows.select(*keys, "category", amount_value("amount").alias("amount"))
    return dedup_by_key(typed, keys)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column collapse to one; nulls equal nulls.

    Few rows are copies, so they are shuffled first: a task then holds the
    distinct rows of a shuffle partition, not those of a whole input split.
    """
    names = [f"_{i}" for i in range(len(df.columns))]
    return df.toDF(*names).repartition(*names).dropDuplicates().toDF(*df.columns)


def conflicting_duplicates(rows: DataFrame) -> DataFrame:
    """Every version (category, amount text) of ids whose copies disagree within a date.

    Versions are counted with a partial aggregation; the number of versions
    of an id is then a window count over that id's versions, which needs one
    shuffle by (dt, event_id) rather than an aggregation and a join back.
    """
    versions = (
        rows.where(F.col("event_id").isNotNull())
        .groupBy("dt", "event_id", "category", "amount")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = Window.partitionBy("dt", "event_id")
    return (
        versions.withColumn("_versions", F.count(F.lit(1)).over(per_id))
        .where(F.col("_versions") >= 2)
        .select("dt", "event_id", "category", "amount", "copies")
    )


def cross_date_duplicates(rows: DataFrame) -> DataFrame:
    """Non-null ids found under two or more dates, with their date span and rows.

    One shuffle by id, ahead of both aggregations, bounds what a task holds.
    """
    per_date = (
        rows.where(F.col("event_id").isNotNull())
        .repartition("event_id")
        .groupBy("event_id", "dt")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_date.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("dates"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("dates") >= 2)
    )


def duplicate_report(rows: DataFrame) -> DataFrame:
    """Per date: rows, null and distinct ids, repeated rows, conflicting ids, bad amounts.

    Three aggregations of shrinking size, each partially aggregated before
    its shuffle: distinct triples, then versions per id, then per date.
    """
    triples = rows.groupBy("dt", "event_id", "category", "amount").agg(
        F.count(F.lit(1)).alias("_copies"),
        amount_kind("amount").eqNullSafe(F.lit("unparseable")).cast("long").alias("_bad"),
    )
    per_id = triples.groupBy("dt", "event_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.col("_bad") * F.col("_copies")).alias("_bad_rows"),
    )
    has_id = F.col("event_id").isNotNull()
    return per_id.groupBy("dt").agg(
        F.sum("_rows").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count_if(has_id).alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_rows"),
        F.count_if(has_id & (F.col("_versions") >= 2)).alias("conflicting_ids"),
        F.sum("_bad_rows").cast("long").alias("bad_amounts"),
    )
