"""Token ids on disk: every document compressed alone with one shared dictionary, so that each can be read alone.

A dataset is a folder with two tables. ``dictionary`` holds the zstandard
dictionary. ``blocks`` holds runs of documents in ascending doc_id order; a
block's payload is

    magic "TIDS", sha256 of the dictionary (32 bytes), number of documents (uint64)
    per document: has an id (uint64, 0 or 1), doc_id (int64), end of its frame (uint64), ids before it in the shard (uint64)
    the documents' frames: little-endian uint32 ids, compressed

all little-endian. A shard is what one task wrote; the shards follow each other.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch import session
from daybatch.llm.shared import shared_folder
from daybatch.llm.tokens import SPACED_WORDS, encoder, tokenizer_file
from daybatch.sources.tables import load

MAGIC = b"TIDS"
HEADER = struct.Struct("<4s32sQ")
INDEX = np.dtype([("named", "<u8"), ("doc_id", "<i8"), ("end", "<u8"), ("start", "<u8")])
BLOCKS = "shard int, first_id long, last_id long, documents long, tokens long, payload binary"
#: A block is closed at so many bytes of frames or documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 20, 4096
#: The dictionary's size, and the documents it is trained on: about so many, of each at most so many ids.
DICTIONARY_BYTES, SAMPLE, SAMPLE_IDS = 64 << 10, 1000, 2048


def train(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for texts like the samples; of too few or too even samples, their own bytes."""
    if len(samples) >= 50:
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            pass  # the trainer finds nothing to learn in some inputs; any bytes are a valid dictionary
    return b"".join(samples)[-size:].ljust(8, b"\0")


def pack_block(rows: list[tuple[int | None, int, bytes]], digest: bytes) -> bytes:
    """A block's payload from (doc_id, ids before it in the shard, frame) of each document."""
    index = np.zeros(len(rows), INDEX)
    index["named"] = [i is not None for i, _, _ in rows]
    index["doc_id"] = [i or 0 for i, _, _ in rows]
    index["start"] = [s for _, s, _ in rows]
    index["end"] = np.cumsum([len(f) for _, _, f in rows])
    return HEADER.pack(MAGIC, digest, len(rows)) + index.tobytes() + b"".join(f for _, _, f in rows)


def read_block(payload: bytes, dictionary: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the shard, ids) of a block's documents; only the wanted ones are decompressed."""
    magic, digest, count = HEADER.unpack_from(payload)
    if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a block of token ids written with this dictionary")
    index = np.frombuffer(payload, INDEX, count, HEADER.size)
    frames = memoryview(payload)[HEADER.size + index.nbytes :]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    begin = 0
    for named, doc_id, end, start in index.tolist():
        own = doc_id if named else None
        if wanted is None or own in wanted:
            yield own, start, reader.decompress(frames[begin:end])
        begin = end


def write_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every document, with ``end_id`` after it, into a new dataset at ``path``.

    Null and empty texts have the end id alone. Documents without a doc_id
    come first; rows with the same doc_id are separate documents.
    """
    end = end_id.to_bytes(4, "little")
    documents = documents.select("doc_id", "text")

    def encoded(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer, SPACED_WORDS)
        return pd.Series([ids + end for ids in encode(texts)], dtype=object)

    count = documents.count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # Of a long text its beginning, as that is where a frame has nothing else to refer to.
    begun = F.substring("text", 1, 4 * SAMPLE_IDS)
    sampled = documents.filter(chance < SAMPLE / max(count, 1)).filter("text is not null").select(begun.alias("text"))
    ids = sampled.select(F.substring(F.pandas_udf(encoded, "binary")("text"), 1, 4 * SAMPLE_IDS))
    samples = sorted(bytes(r[0]) for r in ids.collect())
    dictionary = train(samples)
    digest = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, SPACED_WORDS)
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, rows, size, before, first = TaskContext.get().partitionId(), [], 0, 0, 0

        def block() -> pd.DataFrame:
            ids = [i for i, _, _ in rows if i is not None]
            made = (shard, min(ids, default=None), max(ids, default=None), len(rows), before - first, pack_block(rows, digest))
            return pd.DataFrame([made], columns=["shard", "first_id", "last_id", "documents", "tokens", "payload"]).astype(
                {"first_id": "Int64", "last_id": "Int64"}
            )

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode.each(batch["text"])):
                ids += end
                rows.append((None if pd.isna(doc_id) else int(doc_id), before, writer.compress(ids)))
                before += len(ids) // 4
                size += len(rows[-1][2])
                if size >= BLOCK_BYTES or len(rows) >= BLOCK_DOCUMENTS:
                    yield block()
                    rows, size, first = [], 0, before
        if rows:
            yield block()

    spark = documents.sparkSession
    spark.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, BLOCKS).write.parquet(
        f"{path}/blocks"
    )


def read_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of a dataset's documents, or of some: ids as written, start the number of ids before them.

    Asked for some documents, it reads only blocks that can hold them and
    decompresses only their own frames.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()[0])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum("tokens").alias("tokens"))
        .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    )
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        holds = F.lit(False)
        for i in wanted:
            holds = holds | F.lit(i).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.filter(holds)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, payload in zip(batch["shard"], batch["payload"]):
                rows = list(read_block(payload, dictionary, wanted))
                made = pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                yield made.assign(shard=shard)

    documents = blocks.select("shard", "payload").mapInPandas(read, "doc_id long, start long, ids binary, shard int")
    # one small row for each task that wrote
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "ids"
    )


def written_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and checksum of every document's ids, read back from the files they were written to."""
    shared_folder(spark)
    path = session.scratch_path(spark, "token-ids")
    write_ids(load(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
