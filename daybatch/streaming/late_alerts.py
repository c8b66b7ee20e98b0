"""Rerun requests raised as raw objects land for dates already published.

The listing arrives as a stream and is joined to the static latest marker
time of each date; visible objects landed after it are counted per date in a
streaming aggregation. Each micro-batch replaces the alert rows of the dates
it updated (the date is the partition key) and records those dates as rerun
requests under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybatch.functions.values import is_visible
from daybatch.operators.readiness import latest_markers
from daybatch.schemas import LISTING_SCHEMA
from daybatch.sources import partitions

ALERT_SCHEMA = "late_files bigint, late_bytes bigint, first_late timestamp_ntz, marker_at timestamp_ntz, run_date string"


def start(
    spark: SparkSession, source: str, markers: DataFrame, alerts: str, requests: str, checkpoint: str
) -> StreamingQuery:
    marked = latest_markers(markers)
    listing = spark.readStream.schema(LISTING_SCHEMA).parquet(source)
    late = (
        listing.where(is_visible("file_name"))
        .join(marked, listing["dt"] == marked["run_date"])
        .where(F.col("landed_at") > F.col("marker_at"))
    )
    agg = late.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("late_files"),
        F.sum("size_bytes").cast("long").alias("late_bytes"),
        F.min("landed_at").alias("first_late"),
        F.max("marker_at").alias("marker_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        partitions.overwrite_partitions(batch, alerts)
        (
            batch.select("run_date", F.lit(batch_id).cast("long").alias("request_batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**partitions.NO_COMMIT_FILE)
            .partitionBy("request_batch")
            .parquet(requests)
        )

    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    df = partitions.read_table(spark, alerts, spark.createDataFrame([], ALERT_SCHEMA).schema)
    return df.select("run_date", "late_files", "late_bytes", "first_late", "marker_at")
