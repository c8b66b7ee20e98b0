"""Connected components of a graph given as links, in few rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybatch.llm.shared import saved

#: Links that a task joins up at once, so that its memory is bounded.
TOGETHER = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the given links but the smallest of its component, with that smallest one."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while True:
        of_one, of_other = low[one], low[other]
        if (of_one == of_other).all():
            break
        least = np.minimum(of_one, of_other)
        np.minimum.at(low, of_one, least)
        np.minimum.at(low, of_other, least)
        while (low[low] != low).any():
            low = low[low]
    linked = low != np.arange(len(nodes))
    return nodes[linked], nodes[low[linked]]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as fewer ones with the same components, ``TOGETHER`` at a time."""

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        found = smallest_reachable(*[table[name].to_numpy() for name in ("a", "b")])
        return pa.RecordBatch.from_arrays([pa.array(x, table.schema.field(0).type) for x in found], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TOGETHER:
            yield links(held)
            held = []
    if held:
        yield links(held)


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _finished(links: DataFrame) -> bool:
    """Whether every node has one link to a node that has none itself."""
    ends = links.select("a", F.explode(F.array("a", "b")).alias("node")).withColumn("up", (F.col("node") == F.col("a")).cast("int"))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return roles.filter("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has two columns of the same orderable type, ``a`` and ``b``.
    Null ends and links of a node to itself are left out, repeated links and
    their direction don't matter, and an empty table gives an empty table.

    Each round first joins up the links that lie together in one task. Then
    it hangs every node's larger neighbours on its smallest one, then its
    smaller ones, until all links point at the component's smallest node.
    The joins sort and merge, as any side may have as many rows as there are links.
    """
    now = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    while not _finished(now):
        fewer = now.mapInArrow(_joined_up, now.schema)
        ends = fewer.select("a", "b", F.explode(F.array("a", "b")).alias("end"))
        both = ends.select(F.col("end").alias("a"), F.when(F.col("end") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("b"))
        low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest_neighbour(larger)
        smaller = larger.join(low.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = saved(smaller.filter("a <> b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
