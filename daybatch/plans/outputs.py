"""Jobs that write new outputs from a folder of tables and return them read back.

Each takes an optional output location; by default a new folder under the
session's shared ``spark.checkpoint.dir`` is used, so the output survives the
loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch import session
from daybatch.operators import aggregate, quality
from daybatch.operators.readiness import header_verdicts
from daybatch.plans import ranges
from daybatch.sources import partitions, raw
from daybatch.sources.raw import RawZone
from daybatch.sources.tables import load


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else session.scratch_path(spark, name)


def land_raw_slices(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land every event row as header CSV under raw/events/dt=D/ and read the zone back as text."""
    lake = _out(spark, lake, "lake")
    rows = load(spark, root, "event_rows")
    raw.land_raw(rows, lake)
    dates = [r.dt for r in rows.select("dt").distinct().collect()]
    back = raw.read_raw_text(spark, lake, dates, check_header=True)
    return back.select("dt", "event_id", "category", "amount")


def write_raw_slice(spark: SparkSession, root: str, run_date: str = "2025-10-02", lake: str | None = None) -> DataFrame:
    """Replace slice D with the event rows of D as header CSV and read it back as text."""
    lake = _out(spark, lake, "lake")
    rows = load(spark, root, "event_rows").where(F.col("dt") == F.lit(run_date))
    raw.write_raw_slice(rows, lake, run_date)
    return raw.read_slice_text(spark, lake, run_date)


def size_output(spark: SparkSession, root: str, max_rows: int = 1_000_000, table: str | None = None) -> DataFrame:
    """Write all event rows partitioned by dt in the fewest files of at most ``max_rows`` rows."""
    table = _out(spark, table, "sized")
    rows = load(spark, root, "event_rows")
    partitions.write_sized(rows, table, "dt", max_rows)
    return partitions.file_sizes(spark, table, "dt", rows.schema)


def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count words of ``text_lines`` and write tab-separated word and count lines to ``out``."""
    out = _out(spark, out, "word-count")
    counts = aggregate.word_count(load(spark, root, "text_lines"))
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.mode(
        "overwrite"
    ).text(out)
    back = spark.read.text(out)
    parts = F.split("value", "\t")
    return back.select(parts[0].alias("word"), parts[1].cast("long").alias("count"))


def quarantine_bad_amounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean typed rows and quarantined rows to two tables; return the quarantine."""
    out = _out(spark, out, "quarantine")
    clean, bad = quality.quarantine_split(load(spark, root, "event_rows"))
    partitions.overwrite_partitions(clean, f"{out}/clean", column="dt")
    partitions.overwrite_partitions(bad, f"{out}/quarantine", column="dt")
    schema = "file_path string, event_id string, category string, amount string, reason string, dt string"
    return spark.read.schema(schema).parquet(f"{out}/quarantine").select(
        "file_path", "dt", "event_id", "category", "amount", "reason"
    )


def raw_slices_to_parquet(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Convert the raw zone to a typed table partitioned by dt, leaving out dates with header drift.

    The dates left out, with their drifted files and verdicts, are written
    beside the table as ``<table>-left-out``.
    """
    table = _out(spark, table, "typed-events")
    listing = load(spark, root, "raw_files")
    zone = RawZone(listing=listing, rows=load(spark, root, "event_rows"))
    written, left_out = ranges.raw_slices_to_parquet(spark, zone, table)
    drifted = header_verdicts(listing).where(F.col("verdict") != "ok").join(left_out, "dt", "left_semi")
    drifted.write.mode("overwrite").parquet(f"{table}-left-out")
    return written


def publish_clean_totals(spark: SparkSession, root: str, max_null_rate: float = 0.05, lake: str | None = None) -> DataFrame:
    """Publish daily totals with cleansed categories to a lake and return the dates that readers may trust."""
    zone = RawZone(listing=load(spark, root, "raw_files"), rows=load(spark, root, "event_rows"))
    return ranges.publish_clean_totals(spark, zone, _out(spark, lake, "lake"), max_null_rate=max_null_rate)
