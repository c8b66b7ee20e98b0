"""Removing long passages that occur more than once, found by sorting suffixes.

A suffix is told apart by the bytes it begins with, here ``size`` of them, and
two suffixes that agree in those are a repeat. Sorting the suffixes of a whole
corpus with their bytes would move every byte hundreds of times, so the
suffixes are sorted by tokens, hashes of stretches of their first bytes, and
in two steps:

1. Every suffix has an anchor: the 256 bytes within its first ``size`` that
   hash lowest. Equal suffixes have equal anchors in the same place, and about
   60 neighbouring suffixes share one. Such a block of suffixes is sorted by its
   anchor, then by all its bytes. Blocks with equal bytes are repeats as a
   whole, and a block whose anchor occurs nowhere else has none.
2. Only the suffixes of blocks that share an anchor but differ, as at the ends
   of a repeated passage, are sorted one by one.

Both sorts deal the tokens out to ranges between sampled splitters. The
position is part of the order, so a passage that is in every document is split
between ranges like any other rows; what meets at a border is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.llm.shared import saved
from daybatch.sources.tables import load

#: Bytes of an anchor, or half a suffix's bytes if those are fewer.
ANCHOR = 256
#: Longest stretch of a text that is hashed at once.
STRETCH = 1 << 20
#: Bytes of the texts whose suffixes leave a task together.
PART = 2 << 20

_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(factor: int) -> np.ndarray:
    out = np.full(STRETCH + 1, factor & _MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part of ``data`` follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def tokens(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` to ``ends``; equal bytes have equal hashes wherever they are."""
    found = (sums[ends] - sums[starts]) * _DOWN[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def stretches(data: bytes, size: int, longest: int = STRETCH) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, bytes) of parts that together hold each run of ``size`` bytes once."""
    for at in range(0, max(len(data) - size + 1, 0), longest - size):
        yield at, np.frombuffer(data, np.uint8, min(longest - 1, len(data) - at), at)


def blocks(sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): the suffixes from first to last have their anchor at the same place."""
    width = min(ANCHOR, size - size // 2)
    at = np.arange(len(sums) - width)
    low = np.uint64(STRETCH - 1)
    least = (tokens(sums, at, at + width) & ~low) | at.astype(np.uint64)  # of equal hashes the leftmost
    seen, span = 1, size - width + 1
    while seen < span:
        step = min(seen, span - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    anchor = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    return anchor[first], first, np.concatenate((first[1:], [len(anchor)])) - 1


def multikey_order(keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order by the first key, then only what is tied by the next, and so on.

    Also returns, for each key, which places of the order begin a new group of
    rows that agree up to this key.
    """
    order = np.argsort(keys[0])
    begins, new = [], np.zeros(len(order), bool)
    new[:1] = True
    for depth, key in enumerate(keys):
        if depth:
            tied = ~new
            tied[:-1] |= ~new[1:]
            rows, group = order[tied], np.cumsum(new)[tied]
            order[tied] = rows[np.lexsort((key[rows], group))]
        ordered = key[order]
        new = new.copy()
        new[1:] |= ordered[1:] != ordered[:-1]
        begins.append(new)
    return order, begins


def in_parts(batches: Iterator[pa.RecordBatch], size: int = PART) -> Iterator[pa.RecordBatch]:
    """The batches cut to about ``size`` bytes of text, as what is made of a batch takes up more than its texts."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows] if starts else []):
            yield batch.slice(start, end - start)


def _with_rows(batch: pa.RecordBatch, rows: list[np.ndarray], columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """The given columns beside the doc_id and text_hash of the batch's rows that they come from."""
    empty = np.zeros(0, np.int64)
    at = pa.array(np.concatenate([empty, *rows]))
    own = {name: batch.column(name).take(at) for name in ("doc_id", "text_hash")}
    made = {name: pa.array(np.concatenate([empty.astype(parts[0].dtype if parts else np.int64), *parts])) for name, parts in columns.items()}
    return pa.RecordBatch.from_pydict(own | made)


KEY = "doc_id long, text_hash int"


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    got = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(got).combine_chunks() if got else None


def repeated_blocks(texts: DataFrame, size: int) -> DataFrame:
    """(key, first, last, whole): blocks that are repeats as a whole, and those to compare suffix by suffix."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows, columns = [], {name: [] for name in ("first", "last", "anchor", "block")}
            for i, data in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for offset, part in stretches(data or b"", size):
                    sums = prefix_sums(part)
                    anchor, first, last = blocks(sums, size)
                    width = min(ANCHOR, size - size // 2)
                    place = (anchor - first).astype(np.uint64) * np.uint64(_FACTOR)
                    rows.append(np.full(len(first), i))
                    columns["first"].append((first + offset).astype(np.int32))
                    columns["last"].append((last + offset).astype(np.int32))
                    columns["anchor"].append(tokens(sums, anchor, anchor + width).view(np.int64))
                    columns["block"].append((tokens(sums, first, last + size) ^ place).view(np.int64))
            if rows:
                yield _with_rows(batch, rows, columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        order, (anchor, block) = multikey_order([table[name].to_numpy() for name in ("anchor", "block")])
        group, same = np.cumsum(anchor) - 1, np.cumsum(block) - 1
        whole = np.bincount(same)[same] > 1
        differ = np.bincount(group, weights=block)[group] > 1
        differ |= (group == 0) | (group == group[-1])  # may go on in the next range
        one = differ & block  # one of each kind stands for all
        at = np.concatenate((order[whole], order[one]))
        found = table.select(["doc_id", "text_hash", "first", "last"]).take(pa.array(at))
        yield from found.append_column("whole", pa.array(np.arange(len(at)) < whole.sum())).to_batches()

    cut_up = texts.mapInArrow(cut, f"{KEY}, first int, last int, anchor long, block long")
    dealt = cut_up.repartitionByRange("anchor", "block", "doc_id", "first")
    return saved(dealt.mapInArrow(compare, f"{KEY}, first int, last int, whole boolean"), "repeated-blocks")


def _joined(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    other = lists.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "places")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return texts.join(other, same, how).drop("_doc_id", "_text_hash")


def repeated_suffixes(texts: DataFrame, unclear: DataFrame, size: int) -> DataFrame:
    """(key, first): suffixes of the unclear blocks whose first ``size`` bytes another one has too."""
    listed = unclear.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows, columns = [], {name: [] for name in ("first", "head", "tail")}
            places = batch.column("places").to_pylist()
            for i, data in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                wanted = np.zeros(len(data) + 1, np.int32)
                np.add.at(wanted, [p["first"] for p in places[i]], 1)
                np.add.at(wanted, [p["last"] + 1 for p in places[i]], -1)
                wanted = np.cumsum(wanted) > 0
                for offset, part in stretches(data, size):
                    own = wanted[offset : offset + min(len(part) - size + 1, STRETCH - size)]
                    at = np.flatnonzero(own)
                    if len(at):
                        sums = prefix_sums(part)
                        rows.append(np.full(len(at), i))
                        columns["first"].append((at + offset).astype(np.int32))
                        columns["head"].append(tokens(sums, at, at + size).view(np.int64))
                        tail = tokens(sums, at + size // 2, at + size) >> np.uint64(33)
                        columns["tail"].append(tail.astype(np.int32))
            if rows:
                yield _with_rows(batch, rows, columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        order, (_, equal) = multikey_order([table[name].to_numpy() for name in ("head", "tail")])
        group = np.cumsum(equal) - 1
        repeated = np.bincount(group)[group] > 1
        border = equal & ((group == 0) | (group == group[-1]))  # one of each group at an end of the range
        at = np.concatenate((order[repeated], order[border]))
        inner = np.arange(len(at)) < repeated.sum()
        yield from table.take(pa.array(at)).append_column("repeated", pa.array(inner)).to_batches()

    cut_up = _joined(texts, listed, "inner").mapInArrow(cut, f"{KEY}, first int, head long, tail int")
    dealt = cut_up.repartitionByRange("head", "tail", "doc_id", "first")
    found = saved(dealt.mapInArrow(compare, f"{KEY}, first int, head long, tail int, repeated boolean"), "repeated-suffixes")
    borders = found.filter("not repeated")
    met = borders.groupBy("head", "tail").count().filter("count > 1").select("head", "tail")
    return (
        found.filter("repeated").union(borders.join(met, ["head", "tail"], "left_semi").select(found.columns))
        .select("doc_id", "text_hash", "first")
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans as one, in order: an array of (start, end)."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return np.column_stack((starts[new], ends[np.concatenate((new[1:], [True]))]))


def without_repeats(documents: DataFrame, size: int = 400, whole_characters: bool = False) -> DataFrame:
    """Add spans and kept to documents: the repeated bytes of each text, and the rest of it.

    A byte is repeated if it is in a run of ``size`` bytes of one text that
    also starts anywhere else, in another text or the same, overlaps included.
    Every occurrence goes. ``spans`` lists the removed runs as (start, end);
    ``kept`` is binary, as a run can begin inside a character. With
    ``whole_characters`` the runs are narrowed to whole characters, so that
    ``kept`` is valid UTF-8.

    A null text counts as empty. Rows equal in doc_id and text are repeats of
    each other like any texts; every row gives a row.
    """
    texts = documents.withColumn("text_hash", F.hash("text"))
    light = texts.select("doc_id", "text_hash", "text").filter(F.octet_length("text") >= size)
    found = repeated_blocks(light, size)
    suffixes = repeated_suffixes(light, found.filter("not whole"), size)
    spans = found.filter("whole").select("doc_id", "text_hash", F.col("first"), F.col("last")).union(
        suffixes.select("doc_id", "text_hash", "first", F.col("first").alias("last"))
    )
    listed = spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("places"))

    @F.pandas_udf("spans array<struct<start: int, end: int>>, kept binary")
    def cut(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for own, repeats in zip(text, places):
            data = (own or "").encode("utf-8")
            if repeats is None or not len(repeats):
                out.append(([], data))
                continue
            first = np.array([p["first"] for p in repeats], np.int64)
            last = np.array([p["last"] for p in repeats], np.int64)
            runs = merged(first, last + size).tolist()
            if whole_characters:
                for run in runs:
                    while run[0] < run[1] and data[run[0]] & 0xC0 == 0x80:
                        run[0] += 1
                    while run[1] > run[0] and run[1] < len(data) and data[run[1]] & 0xC0 == 0x80:
                        run[1] -= 1
            edges = [0, *[e for run in runs for e in run], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(([{"start": a, "end": b} for a, b in runs], kept))
        return pd.DataFrame(out, columns=["spans", "kept"])

    return _joined(texts, listed, "left").withColumn("_cut", cut("text", "places")).select(*documents.columns, "_cut.*")


def without_repeated_passages(documents: DataFrame, size: int = 400) -> DataFrame:
    """The documents with texts that lack the repeated passages; n_chars, if there is one, follows the text."""
    cut = without_repeats(documents, size, whole_characters=True)
    out = cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept").cast("string")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return out.select(documents.columns)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that occur again."""
    cut = without_repeats(load(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),  # a run can begin or end inside a character
    )
