"""Near-duplicates by SimHash: fingerprints that differ in few bits, linked transitively."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.llm.components import connected_components
from daybatch.llm.shared import saved
from daybatch.sources.tables import load


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed long.

    A bit is set if it is set in over half of the XXH64 values (seed 42) of
    the text's word shingles, repeats included. A-Z count as a-z. A text of
    fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1))
    digest = xxhash.xxh64_intdigest
    values = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())), np.uint64, len(starts)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 16):  # a long text in bounded memory
        ones += np.unpackbits(values[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(2 * ones > len(values), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): every document's fingerprint."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return documents.select("doc_id", bits("text").alias("bits"))


def _byte_masks(distance: int) -> list[int]:
    """Masks of every choice of 8 - ``distance`` of a fingerprint's eight bytes.

    Each differing bit spoils one byte, so two close fingerprints agree under at least one mask.
    """
    if not 0 <= distance < 8:
        raise ValueError("the index finds fingerprints that differ in at most 7 bits")
    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(8), 8 - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(bits: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) of all fingerprints of the column ``bits`` at most ``distance`` bits apart.

    An inverted index lists the fingerprints under the values that their
    bytes have at given positions. For each pair of a list the shared
    positional bytes are counted; as every differing bit spoils one byte,
    pairs that share fewer than 8 - distance go, and the rest are compared
    bit by bit.

    The members of a list agree in 8 - distance bytes, so lists stay short
    even where very many documents are near copies of one: equal fingerprints
    are one entry, and others differ within the few bytes left.

    Both joins are told to sort and merge. The index has many times the rows
    of ``bits``, which Spark's estimate of its size doesn't know of, so it
    would be broadcast through the driver.
    """
    masks = _byte_masks(distance)
    index = bits.distinct().select(
        "bits",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "value"),
    )
    several = index.groupBy("mask", "value").count().filter("count > 1").drop("count")
    listed = saved(index.join(several.hint("merge"), ["mask", "value"]), "postings")
    other = listed.select("mask", "value", F.col("bits").alias("other"))
    differ = F.col("bits").bitwiseXOR(F.col("other"))
    shared = sum(
        (F.shiftrightunsigned(differ, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)
    )
    return (
        listed.join(other.hint("merge"), ["mask", "value"])
        .filter(F.col("bits") < F.col("other"))
        .filter(shared >= 8 - distance)
        .filter(F.bit_count(differ) <= distance)
        .select(F.col("bits").alias("a"), F.col("other").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, bits, component_id, component): the documents' fingerprints and groups of near-duplicates.

    component_id is the smallest doc_id that is reachable over fingerprints at
    most ``distance`` bits apart, the document's own included; component tells
    groups apart that have the same smallest doc_id. Null and empty
    texts have fingerprint 0 and are linked like any other; a null doc_id is
    passed over in naming a group; every row of ``documents`` gives a row;
    columns other than doc_id and text aren't read.
    """
    marked = saved(fingerprints(documents.select("doc_id", "text"), shingle), "fingerprints")
    distinct = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(distinct.select("bits"), distance))
    group = F.coalesce(F.col("component"), F.col("bits"))
    member = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "first_id", group.alias("component"))
    named = saved(member, "members")
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(first, "component").select("bits", "component_id", "component"), "bits").select(
        "doc_id", "bits", "component_id", "component"
    )


def one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one of each group of near-duplicates, that with the smallest doc_id.

    Different texts with the same doc_id are separate documents. Of a group's
    rows with the smallest doc_id that with the smallest fingerprint stays, then
    that with the smallest values. A document without a doc_id has no name to be
    compared by and stays.
    """
    named = documents.filter("doc_id is not null")
    found = saved(near_duplicates(named, shingle, distance), "near-duplicates")
    first = found.filter("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("bits").alias("bits"))
    shared = found.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    single = named.join(first.join(shared, "doc_id", "left_anti"), "doc_id", "left_semi").select(documents.columns)
    # Only rows that share their doc_id need their fingerprints again to be told apart. They are saved first, as Spark
    # would otherwise fingerprint all rows ahead of the join.
    several = saved(named.join(shared, "doc_id", "left_semi").select(F.struct(*documents.columns).alias("row")), "shared-ids")
    marked = fingerprints(several.select(F.col("row").alias("doc_id"), "row.text"), shingle).select(
        F.col("doc_id").alias("row"), F.col("doc_id.doc_id").alias("doc_id"), "bits"
    )
    chosen = marked.join(first, ["doc_id", "bits"], "left_semi").groupBy("doc_id", "bits").agg(F.min("row").alias("row"))
    return single.union(chosen.select("row.*")).union(documents.filter("doc_id is null"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint in hexadecimal and the group's smallest doc_id."""
    found = near_duplicates(load(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
