"""Packing documents into training sequences of a fixed length with little left over."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.llm.shared import running_total, saved
from daybatch.llm.tokens import WORDS, encoder, grouped, tokenizer_file
from daybatch.sources.tables import load

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``capacity``.

    A null or empty text has the end id alone. Every row gives its own pieces,
    also rows with equal or null doc_id. ``with_ids`` adds the ids themselves,
    little-endian unsigned 32-bit integers. They take up more than the texts,
    so the pieces leave a task in parts of about a megabyte.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, WORDS)
        for batch in batches:
            doc_ids = iter(batch["doc_id"])
            for group in grouped((ids + end for ids in encode.each(batch["text"]))):
                out = []
                for ids, doc_id in zip(group, doc_ids):
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        out.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
                made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])
                yield made.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids binary" * with_ids)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan the sequences for so many pieces of each length.

    Returns (length, first, each, sequences, sequence, offset): from the piece
    numbered ``first`` among those of its length, ``each`` lie side by side
    from ``offset`` in each of so many sequences, numbered from ``sequence``.

    A sequence starts with the longest piece left and takes the longest that
    fits, again and again. Then its smallest piece gives way to the two
    unpacked ones that fill the widened gap best, if they fill it better. The
    same is done at once as often as the pieces last. So the work depends on
    the capacity, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(capacity + 1)
    first = np.zeros(capacity + 1, np.int64)
    plan, sequence = [], 0
    while left.any():
        rest = left.copy()
        fitting = np.maximum.accumulate(np.where(rest > 0, lengths, 0))  # the longest that is left, up to each length
        used: dict[int, int] = {}
        gap = capacity
        while gap and (length := int(fitting[gap])):
            take = min(int(rest[length]), gap // length)
            used[length] = used.get(length, 0) + take
            rest[length] -= take
            gap -= take * length
            if not rest[length]:
                fitting = np.maximum.accumulate(np.where(rest > 0, lengths, 0))
        small = min(used)
        wide = gap + small
        if gap and len(used) + used[small] > 2:
            larger = lengths[1 : wide + 1][rest[1 : wide + 1] > 0]
            other = fitting[np.minimum(larger, wide - larger)]
            alone = (other == larger) & (rest[larger] < 2)
            other = np.where(alone, fitting[np.maximum(larger - 1, 0)], other)
            both = np.where(other > 0, larger + other, 0)
            if len(both) and (best := int(both.argmax()), int(both.max()))[1] > small:
                used[small] -= 1
                for length in (int(larger[best]), int(other[best])):
                    used[length] = used.get(length, 0) + 1
        used = {length: n for length, n in used.items() if n}
        times = min(int(left[length]) // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            plan.append((length, int(first[length]), n, times, sequence, offset))
            first[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return plan


def pack(cut: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to pieces with a length from 1 to ``capacity``.

    Only the number of pieces of each length goes to the driver, at most
    ``capacity`` figures. The pieces of a length are numbered in the order of
    a hash and look their place up in the plan. Equal pieces are separate
    pieces; no pieces give no rows.
    """
    counts = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}
    plan = np.array(sorted(best_two_fit(counts, capacity)), np.int64).reshape(-1, 6)
    length, first, each, times, sequence, offset = plan.T
    starts = length * (1 << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, lengths.to_numpy() * (1 << 48) + numbers.to_numpy(), side="right") - 1
        n, beside = np.divmod(numbers.to_numpy() - first[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + n, "offset": offset[at] + beside * length[at]})

    key = F.xxhash64("doc_id", "piece")
    numbered = running_total(cut.withColumn("_key", key), ["length"], "_key", ["doc_id", "piece"], F.lit(1), "_number")
    return numbered.withColumn("_place", place("length", "_number")).select(
        *cut.columns, "_place.sequence_id", "_place.offset"
    )


def packed_documents(
    documents: DataFrame, tokenizer: str | None = None, end_id: int = 1, capacity: int = 4096, with_ids: bool = False
) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    A sequence is its pieces' ids in the order of their offsets, without gaps.
    Sequence and offset also tell the pieces of repeated documents apart.
    """
    cut = pieces(documents, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id, capacity, with_ids)
    return pack(saved(cut, "pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(load(spark, sf_dir, "documents"))
