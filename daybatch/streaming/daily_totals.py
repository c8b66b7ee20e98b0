"""Per-date category counts and sums kept current as raw files land.

State is append-only: each micro-batch stores the survivors of its own rows
per (dt, event_id) under partition (dt, batch). Because the survivor rule is a
minimum, a key's current survivor is the minimum over its stored versions.

A micro-batch then sums the survivors of the dates it touched anew and
replaces their totals. Amounts are only ever added, never taken back from a
running total, so the totals stay as exact as those of the batch job. A
replayed batch reads the same state (its own and older) and rewrites the same
partitions, so a restart neither loses nor double-counts rows. Late files are
more rows of their date; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybatch import session
from daybatch.functions.values import amount_value
from daybatch.operators.aggregate import count_sum
from daybatch.operators.dedup import dedup_by_key
from daybatch.schemas import RAW_ZONE_SCHEMA
from daybatch.sources import layout, partitions
from daybatch.sources.raw import CSV_READ_OPTIONS

ROWS_SCHEMA = "file_path string, dt string, event_id string, category string, amount string, channel string"
STATE_SCHEMA = "event_id string, category string, amount double, dt string, batch bigint"
TOTALS_SCHEMA = "category string, cnt bigint, total double, dt string"


def _write(df: DataFrame, path: str, cols: tuple[str, ...]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**partitions.NO_COMMIT_FILE)
        .partitionBy(*cols)
        .parquet(path)
    )


def _read_dates(spark: SparkSession, table: str, schema: str, dates: list[str] | None) -> DataFrame:
    """Rows of ``table`` under the given dates only, listing no other date's folders."""
    struct = spark.createDataFrame([], schema).schema
    if dates is None:
        return partitions.read_table(spark, table, struct)
    present = {st.name for st in session.glob(spark, f"{table}/dt=*") if st.is_dir}
    dirs = [f"{table}/dt={d}" for d in sorted(set(dates)) if f"dt={d}" in present]
    if not dirs:
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).option("basePath", table).parquet(*dirs)


def _update(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, totals: str) -> None:
    typed = batch.select("dt", "event_id", "category", amount_value("amount").alias("amount"))
    fresh = dedup_by_key(typed, ["dt", "event_id"]).withColumn("batch", F.lit(batch_id).cast("long"))
    _write(fresh.hint("rebalance", "dt"), state, ("dt", "batch"))
    batches: dict[str, set[str]] = {}
    for st in session.glob(spark, f"{state}/dt=*/batch=*"):
        date, own = (part.split("=", 1)[1] for part in st.path.rstrip("/").split("/")[-2:])
        batches.setdefault(date, set()).add(own)
    dates = [d for d, stored in batches.items() if str(batch_id) in stored]
    if not dates:
        return
    # The survivors of a single batch need no second comparison.
    new = [d for d in dates if len(batches[d]) == 1]
    older = _read_dates(spark, state, STATE_SCHEMA, [d for d in dates if len(batches[d]) > 1])
    kept = dedup_by_key(older, ["dt", "event_id"]).unionByName(
        _read_dates(spark, state, STATE_SCHEMA, new).select("dt", "event_id", "category", "amount")
    )
    _write(count_sum(kept, ["dt", "category"]).hint("rebalance", "dt"), totals, ("dt",))


def start(
    spark: SparkSession,
    source: str,
    state: str,
    results: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over raw-row files arriving under ``source``; totals go to ``results``."""
    reader = spark.readStream.schema(ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _update(spark, df, bid, state, results))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_from_raw_zone(
    spark: SparkSession, lake: str, state: str, results: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Follow the raw CSV zone of ``lake`` itself: each newly landed file under raw/events/dt=D/.

    Files are read under the fixed column schema with ``dt`` from the folder
    name; Spark validates each file's header, so a drifted file stops the
    stream instead of shifting values. Landings only add rows: a slice
    rewritten with fewer rows needs a batch rerun of its date.
    """
    rows = (
        spark.readStream.schema(RAW_ZONE_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .csv(layout.raw_root(lake))
        .select(F.col("_metadata.file_path").alias("file_path"), "dt", "event_id", "category", "amount")
    )
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: _update(spark, df, bid, state, results)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_results(spark: SparkSession, results: str) -> DataFrame:
    """Current totals of every date, as category, cnt, total, run_date."""
    found = _read_dates(spark, results, TOTALS_SCHEMA, None)
    return found.select("category", "cnt", "total", F.col("dt").alias("run_date"))
