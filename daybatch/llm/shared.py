"""What the text operators share: saved intermediate tables and running totals."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch import session

#: A word: a run without ASCII white space (space, tab, newline, vertical tab, form feed, carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> None:
    """Make sure a folder for intermediate tables is set.

    The cluster's spark.checkpoint.dir is used as it is. Only a local session
    without one gets a new folder of its own, as no other machine reads it.
    """
    try:
        session.checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared folder once and read them back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, so a lost executor costs only its running tasks.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    path = session.scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def running_total(
    rows: DataFrame, group: list[str], key: str, ties: list[str], value: Column, name: str, bits: int = 10
) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row in its group.

    ``key`` is a random long, such as a hash; a group's rows are ordered by it
    and then by ``ties``. Its upper ``bits`` cut every group into ranges of
    about equal size, each summed by a task of its own, and the ranges' totals
    say where each starts. So one group may hold most of the rows.
    """
    part = rows.withColumn("_range", F.shiftright(F.col(key), 64 - bits)).withColumn("_value", value)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        part.groupBy(*group, "_range")
        .agg(F.sum("_value").alias("_sum"))
        .select(
            *[F.col(g).alias(f"_of_{g}") for g in group],
            F.col("_range").alias("_of_range"),
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
        )
    )
    inside = Window.partitionBy(*group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_range") == F.col("_of_range")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (
        part.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .select(*rows.columns, name)
    )


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def shingle_hashes(hashes: Column, width: int) -> Column:
    """A hash of each ``width`` neighbouring hashes; of fewer, one of them all, and none of none."""
    count = F.size(hashes)
    each = F.transform(
        F.sequence(F.lit(0), count - width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])
    )
    return (
        F.when(count >= width, each)
        .when(count > 0, F.array(F.xxhash64(hashes)))
        .otherwise(F.array().cast("array<long>"))
    )
