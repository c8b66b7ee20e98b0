"""Byte-level pair encoding from a file of ranks, and decoding, by recursive queries in each task.

A word's bytes are rows of an in-process DuckDB. Each round of a recursive
query joins neighbouring tokens with the table of merges and contracts every
word's leftmost pair of lowest rank, until no pair is left to merge. Decoding
joins ids with the vocabulary and puts their bytes together in order.

Only words that a worker has not seen before are contracted.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.llm.tokens import SPACED_WORDS, Encoder, Remembered, ends_of, grouped, joined, tokenizer_file
from daybatch.sources.tables import load

#: How texts are split before any merge; pairs never cross a match.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Letters that are contracted in one query.
LETTERS = 1 << 17

# A merge gives the token that has the bytes of both sides; its id is its rank.
MERGES = """
    CREATE TABLE merges AS
    SELECT l.id * 4294967296 + r.id AS pair, v.id AS merged
    FROM (SELECT id, hex(bytes) AS digits, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) v
    JOIN vocabulary l ON l.bytes = unhex(left(v.digits, 2 * v.cut))
    JOIN vocabulary r ON r.bytes = unhex(substr(v.digits, 2 * v.cut + 1))
"""

# Letters are bytes with their own place, that of the next byte of the word, and the ids of both. ``rank`` is that of
# the pair, if it can merge. A merged token takes the place of its right half, so only the left half's row goes.
CONTRACT = """
    WITH RECURSIVE state(word, place, next, id, next_id, rank, going) AS (
        SELECT word, place, next, id, next_id, merged, true
        FROM letters LEFT JOIN merges ON pair = id * 4294967296 + next_id
        UNION ALL
        SELECT word, place, next, id, next_id, CASE WHEN changed THEN merged ELSE rank END, going
        FROM (
            SELECT s.word, s.place, s.rank, best.word IS NOT NULL AS going,
                s.place = best.right_half OR s.next = best.left_half AS changed,
                CASE WHEN s.next = best.left_half THEN best.right_half ELSE s.next END AS next,
                CASE WHEN s.place = best.right_half THEN best.merged ELSE s.id END AS id,
                CASE WHEN s.next = best.left_half THEN best.merged ELSE s.next_id END AS next_id
            FROM state s LEFT JOIN (
                SELECT word, min(turn) // 4294967296 AS merged, min(turn) % 4294967296 AS left_half, arg_min(next, turn) AS right_half
                FROM (SELECT word, next, rank * 4294967296 + place AS turn FROM state WHERE rank IS NOT NULL)
                GROUP BY word
            ) best ON best.word = s.word
            WHERE s.going AND s.place IS DISTINCT FROM best.left_half
        ) LEFT JOIN merges ON pair = CASE WHEN changed THEN id * 4294967296 + next_id END
    )
    SELECT word, id FROM state WHERE NOT going ORDER BY place
"""

# With one thread, rows are aggregated in the order of the subquery; one sort for all texts is faster than one for each.
SPELL = """
    SELECT text, unhex(string_agg(digits, '')) AS bytes
    FROM (SELECT text, digits FROM ids JOIN digits USING (id) ORDER BY place) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Every token's bytes and rank, from lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes with one file of ranks; ``encode`` and ``decode`` take many texts at once.

    A match of ``split`` that is a token as a whole is that token. A word
    takes as many rounds as it has merges, so the work for a single word of n
    letters without a break grows with n * n.
    """

    def __init__(self, path: str, split: str = SPLIT):
        self.ranks = read_ranks(path)
        self.matches = regex.compile(split).findall
        self.of_byte = np.zeros(256, np.int64)
        for token, rank in self.ranks.items():
            if len(token) == 1:
                self.of_byte[token[0]] = rank
        self.sql = duckdb.connect(config={"threads": 1})
        vocabulary = pa.table({"id": pa.array(self.ranks.values(), pa.int64()), "bytes": pa.array(self.ranks, pa.binary())})
        self._query("CREATE TABLE vocabulary AS SELECT * FROM given", given=vocabulary)
        self.sql.execute("CREATE TABLE digits AS SELECT id, hex(bytes) AS digits FROM vocabulary")
        self.sql.execute(MERGES)
        self.words = Remembered(self._contracted)
        self.encode = Encoder(self._encoded, SPACED_WORDS)

    def _encoded(self, runs: pa.StringArray) -> pa.BinaryArray:
        matches = [self.matches(run) for run in runs.to_pylist()]
        return joined(self.words(pa.array(chain.from_iterable(matches), pa.string())), ends_of(matches))

    def _query(self, query: str, **tables: pa.Table) -> duckdb.DuckDBPyConnection:
        for name, table in tables.items():
            self.sql.register(name, table)
        return self.sql.execute(query)

    def _contracted(self, words: pa.StringArray) -> pa.BinaryArray:
        made = [self._contract(group) for group in grouped(words.cast(pa.binary()).to_pylist(), LETTERS)]
        return pa.array(chain.from_iterable(made), pa.binary())

    def _contract(self, data: list[bytes]) -> list[bytes]:
        made = [None if (rank := self.ranks.get(d)) is None else rank.to_bytes(4, "little") for d in data]
        open_ = [i for i, ids in enumerate(made) if ids is None]
        if not open_:
            return made
        sizes = np.array([len(data[i]) for i in open_])
        ids = self.of_byte[np.frombuffer(b"".join(data[i] for i in open_), np.uint8)]
        place = np.arange(len(ids))
        last = np.zeros(len(ids), bool)
        last[np.cumsum(sizes) - 1] = True
        letters = {
            "word": np.repeat(np.arange(len(open_)), sizes),
            "place": place,
            "next": pa.array(place + 1, mask=last),
            "id": ids,
            "next_id": pa.array(np.append(ids[1:], 0), mask=last),
        }
        found = self._query(CONTRACT, letters=pa.table(letters)).fetchnumpy()
        ends = np.cumsum(np.bincount(found["word"], minlength=len(open_))) * 4
        out = found["id"].astype("<u4").tobytes()
        for i, start, end in zip(open_, [0, *ends[:-1].tolist()], ends.tolist()):
            made[i] = out[start:end]
        return made

    def decode(self, encoded: Iterable[bytes]) -> list[bytes]:
        """The bytes that each run of little-endian unsigned 32-bit ids stands for."""
        out: list[bytes] = []
        for group in grouped(encoded):
            ids = np.frombuffer(b"".join(group), "<u4").astype(np.int64)
            text = np.repeat(np.arange(len(group)), [len(data) // 4 for data in group])
            rows = pa.table({"text": text, "place": np.arange(len(ids)), "id": ids})
            spelled = dict(self._query(SPELL, ids=rows).fetchall())
            out += [spelled.get(i, b"") for i in range(len(group))]
        return out


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoder for a file of ranks, kept between tasks."""
    return BytePairs(path)


def encoded(text: Column, path: str) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers; none for a null or empty text.

    Names of special tokens in a text are ordinary text. ``path`` is read by the tasks.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(byte_pairs(path).encode(texts), dtype=object)

    return ids(text)


def decoded(ids: Column, path: str) -> Column:
    """The bytes that ids stand for, the reverse of ``encoded``; ids outside the vocabulary are left out."""

    @F.pandas_udf("binary")
    def texts(data: pd.Series) -> pd.Series:
        return pd.Series(byte_pairs(path).decode(data), dtype=object)

    return texts(ids)


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's ids and of the text that they are decoded to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = load(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = documents.select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
