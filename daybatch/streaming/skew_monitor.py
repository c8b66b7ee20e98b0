"""Per-stage task skew kept current while event-log lines are written.

A streaming aggregation over task-end events keeps, per stage attempt, the
count, maxima and exact medians in Spark's state store; each micro-batch
replaces the small result table with the complete current figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybatch.operators.tasklog import skew_from_tasks, task_ends

LINES_SCHEMA = "log_path string, line_no bigint, line string"


def start(spark: SparkSession, source: str, results: str, checkpoint: str) -> StreamingQuery:
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(source)
    figures = skew_from_tasks(task_ends(lines))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance").write.mode("overwrite").parquet(results)

    return (
        figures.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_results(spark: SparkSession, results: str) -> DataFrame:
    return spark.read.parquet(results)
