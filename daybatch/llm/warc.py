"""WARC archives of web pages: written by Spark, and read back by the chain of their records.

A page may hold text that looks like the start of a record. So a record isn't
known by its first line, but by being where the record before it ends.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch import session
from daybatch.llm.shared import saved, shared_folder
from daybatch.sources.tables import load

#: Most records and about the most bytes of an archive. One task reads an archive, so they bound its memory.
RECORDS, ARCHIVE_BYTES = 1000, 1 << 28
BREAK = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"(?:\A|(?<=\r\n\r\n))WARC/1\.[01]\r\n")
FOUND = (
    "archive string, at long, next long, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: each 20 bits are five hexadecimal and four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str, revisit_from: int = 0, records: int = RECORDS) -> None:
    """Write a record for each row of page_id, url and html to new archives in ``path``.

    Of pages with equal html of at least ``revisit_from`` bytes, that with the
    smallest page_id is a response and the others revisit it, without the
    payload. Archives are compressed as a whole. Null html counts as empty, a null url is left out, and a page
    without a page_id is a response of its own.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    first = rows.filter(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"))
    marked = rows.join(first, "digest", "left").withColumn("first", F.when(F.col("first") < F.col("page_id"), F.col("first")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    again = F.col("first").isNotNull()
    body = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        line("WARC-Profile", F.when(again, REVISIT)),
        line("Payload-Length", F.col("bytes").cast("string")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(BREAK),
        body,
    )
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 1
    records = min(records, max(1, ARCHIVE_BYTES // largest))
    marked.select(record.alias("value")).write.options(lineSep=BREAK, maxRecordsPerFile=records, compression="gzip").text(path)


def candidates(archive: str, content: bytes) -> Iterator[tuple]:
    """What looks like a record of an archive: where it starts, where the next one would, and what it says."""
    for found in _START.finditer(content):
        end = content.find(b"\r\n\r\n", found.end() - 2)
        lines = content[found.end() : max(end, found.end())].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines if ": " in line)
        length = fields.get("Content-Length", "")
        if end < 0 or not length.isdecimal():
            continue
        payload = content[end + 4 : end + 4 + int(length)]
        ids = [re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To")]
        page, refers = (int(m[1]) if m else None for m in ids)
        kind = fields.get("WARC-Type", "")
        if kind == "revisit":
            told = fields.get("Payload-Length", "")
            size, digest = int(told) if told.isdecimal() else None, fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield archive, found.start(), end + 8 + int(length), page, kind, refers, size, digest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``.

    Tasks emit every candidate with the offset of its successor. From each
    archive's start the chain is followed with links that double their reach
    each round, and only the candidates that it meets are records.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                content = gzip.decompress(content) if archive.endswith(".gz") else content
                made = pd.DataFrame(list(candidates(archive, content)), columns=[c.split()[0] for c in FOUND.split(", ")])
                yield made.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = saved(files.mapInPandas(scan, FOUND), "record-candidates")
    starts = found.select("archive", F.col("at").alias("next"))
    links = saved(found.select("archive", "at", "next").join(starts, ["archive", "next"]).select("archive", "at", "next"), "record-links")
    met = found.filter("at = 0").select("archive", "at")
    while not links.isEmpty():
        met = saved(met.union(met.join(links, ["archive", "at"]).select("archive", F.col("next").alias("at"))), "records-met")
        second = links.select("archive", F.col("at").alias("next"), F.col("next").alias("after"))
        links = saved(links.join(second, ["archive", "next"]).select("archive", "at", F.col("after").alias("next")), "record-links")
    return found.join(met, ["archive", "at"], "left_semi")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it is read back from the archives that all pages were written to."""
    shared_folder(spark)
    path = session.scratch_path(spark, "archives")
    write_archives(load(spark, sf_dir, "pages"), path, "2025-01-01T00:00:00Z")
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
