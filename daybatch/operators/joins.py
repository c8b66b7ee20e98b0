"""Joining raw rows to the metadata of their files.

The join is left plain: Spark broadcasts the smaller side if its size in bytes
allows it, and adaptive execution splits a hot key of a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybatch.functions.values import daily_cutoff


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join ``fact`` to ``dim``."""
    return fact.join(dim, list(on), how)


def join_file_metadata(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Every raw row with its file's header, size and landing time, and a lateness flag."""
    files = listing.select("file_path", "header", "size_bytes", "landed_at")
    joined = join_dimension(rows.select("file_path", "dt", "event_id", "category", "amount"), files, ["file_path"])
    return joined.withColumn("late", F.col("landed_at") > daily_cutoff("dt"))
