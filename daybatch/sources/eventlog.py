"""Spark event logs as lines: one row per JSON event line of every log file under a folder.

Spark writes one JSON object per line (rolling ``eventlog_v2_<app>/events_<n>_<app>``
files, possibly compressed); the text source reads them in parallel, one task
per file split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Columns log_path, line_no (null: the text source keeps no line numbers) and line."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("log_path"),
            F.lit(None).cast("long").alias("line_no"),
            F.col("value").alias("line"),
        )
    )
