"""Continuous ingest of landed raw files into a typed table, each file exactly once.

The header verdict of each file comes from the zone listing (a stream-static
join); rows of 'ok' files are written to the table partitioned by dt, and
rejected files are recorded with their header, whether they have rows or not:
those listed when the stream starts at once, others by the next micro-batch.
A file that isn't listed yet can't be judged: the micro-batch fails before it
writes anything, and a restart with a newer listing takes it up again. Both
writes replace the partitions of the micro-batch's id, so a replayed batch
rewrites the same files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybatch.functions.values import amount_value
from daybatch.operators.readiness import header_verdicts
from daybatch.sources import partitions
from daybatch.streaming.daily_totals import ROWS_SCHEMA

TABLE_SCHEMA = "file_path string, event_id string, category string, amount double, dt string, ingest_batch bigint"
REJECT_SCHEMA = "file_path string, dt string, header string, verdict string, ingest_batch bigint"


class UnlistedFileError(RuntimeError):
    """Rows arrived of files that the zone listing doesn't have yet."""


def _unrecorded(verdicts: DataFrame, recorded: DataFrame, batch: int) -> DataFrame:
    """Rejected files that aren't among ``recorded``, as rows of the batch."""
    return (
        verdicts.where(F.col("verdict") != "ok")
        .join(recorded, "file_path", "left_anti")
        .select("file_path", "dt", "header", "verdict", F.lit(batch).cast("long").alias("ingest_batch"))
    )


def _write_batch(batch: DataFrame, batch_id: int, verdicts: DataFrame, table: str, rejects: str) -> None:
    unlisted = batch.join(verdicts, "file_path", "left_anti").select("file_path").first()
    if unlisted:
        raise UnlistedFileError(f"not in the listing: {unlisted.file_path}; restart the stream with a newer listing")
    bid = F.lit(batch_id).cast("long").alias("ingest_batch")
    ok = batch.join(verdicts.where(F.col("verdict") == "ok").select("file_path"), "file_path", "left_semi").select(
        "file_path", "event_id", "category", amount_value("amount").alias("amount"), "dt", bid
    )
    recorded = read_rejects(batch.sparkSession, rejects).where(F.col("ingest_batch") < batch_id)
    bad = _unrecorded(verdicts, recorded, batch_id)
    for df, path, cols in ((ok, table, ("dt", "ingest_batch")), (bad, rejects, ("ingest_batch",))):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**partitions.NO_COMMIT_FILE)
            .partitionBy(*cols)
            .parquet(path)
        )


def start(
    spark: SparkSession, source: str, listing: DataFrame, table: str, rejects: str, checkpoint: str
) -> StreamingQuery:
    verdicts = header_verdicts(listing)
    # A batch may never come for a rejected file without rows, so no batch is waited for.
    _unrecorded(verdicts, read_rejects(spark, rejects), -1).write.mode("append").options(**partitions.NO_COMMIT_FILE).partitionBy(
        "ingest_batch"
    ).parquet(rejects)
    return (
        spark.readStream.schema(ROWS_SCHEMA)
        .parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _write_batch(df, bid, verdicts, table, rejects))
        .trigger(availableNow=True)
        .start()
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return partitions.read_table(spark, table, spark.createDataFrame([], TABLE_SCHEMA).schema).select(
        "file_path", "dt", "event_id", "category", "amount"
    )


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return partitions.read_table(spark, rejects, spark.createDataFrame([], REJECT_SCHEMA).schema)
