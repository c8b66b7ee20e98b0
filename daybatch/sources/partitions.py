"""Date-partitioned Parquet tables: read one date, replace dates, size files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybatch import session
from daybatch.schemas import AGG_SCHEMA
from daybatch.sources import layout

# Data writes leave no committer _SUCCESS file: completion markers are
# written only by ``sources.markers`` and only after a gate has passed.
NO_COMMIT_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def read_table(spark: SparkSession, table: str, schema: StructType = AGG_SCHEMA) -> DataFrame:
    """Read a partitioned table under an explicit schema.

    The explicit schema keeps the partition value as text (otherwise Spark
    infers a date) and gives an empty table with the right columns when the
    folder does not exist yet.
    """
    if not session.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def read_partition(
    spark: SparkSession, table: str, value: str, column: str = "run_date", schema: StructType = AGG_SCHEMA
) -> DataFrame:
    """Rows of one partition; the equality filter becomes a partition filter."""
    return read_table(spark, table, schema).where(F.col(column) == F.lit(value))


def read_stored(spark: SparkSession, table: str, value: str, column: str = "run_date") -> DataFrame:
    """Rows of one partition under the columns that its own files hold, so a missing column is seen."""
    folder = layout.partition_dir(table, value, column)
    if not session.glob(spark, f"{folder}/*.parquet"):
        return read_partition(spark, table, value, column)
    return spark.read.parquet(folder).withColumn(column, F.lit(value))


def stored_columns(spark: SparkSession, table: str, values: list[str] | None = None, column: str = "run_date") -> DataFrame:
    """(column, columns): for each partition value, or some, the columns that all of its own files hold.

    Reading a table under one schema fills a column that a file lacks with
    nulls, which can't be told from stored nulls. So tasks read the files'
    footers, each file as a whole: meant for aggregates, whose files are small.
    The partition column itself is in the folder's name and always there.
    """
    folders = [f"{table.rstrip('/')}/{column}=*"] if values is None else [layout.partition_dir(table, v, column) for v in values]
    found = [f"{folder}/*.parquet" for folder in folders if session.glob(spark, f"{folder}/*.parquet")]
    if not found:
        return spark.createDataFrame([], f"{column} string, columns array<string>")

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [pq.read_schema(pa.BufferReader(content.as_buffer())).names for content in batch.column("content")]
            dates = [unquote(path.split("/")[-2].split("=", 1)[1]) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(dates, pa.string()), pa.array(names, pa.list_(pa.string()))], ["value", "names"])

    files = spark.read.format("binaryFile").load(found).select("path", "content").mapInArrow(footers, "value string, names array<string>")
    every = F.collect_list(F.array_append("names", column))
    in_all = F.reduce(every, F.get(every, F.lit(0)), F.array_intersect)
    return files.groupBy(F.col("value").alias(column)).agg(in_all.alias("columns"))


def replace_partition(df: DataFrame, table: str, value: str, column: str = "run_date") -> None:
    """Replace one partition folder with ``df`` (which may be empty).

    Overwriting the folder itself clears rows left by an earlier run even when
    the new result is empty, and removes a marker inside it before any new
    data is written. Adaptive execution sizes the files.
    """
    (
        df.drop(column)
        .hint("rebalance")
        .write.mode("overwrite")
        .options(**NO_COMMIT_FILE)
        .parquet(layout.partition_dir(table, value, column))
    )


def overwrite_partitions(df: DataFrame, table: str, column: str = "run_date") -> None:
    """Write ``df`` partitioned by ``column``, replacing only the values it holds.

    Dynamic partition replacement is set on this writer, so other dates keep
    their files whatever the session's setting. Zero rows change nothing. The
    rebalance hint clusters rows by date for few files per date, while
    adaptive execution splits a date too large for one task.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**NO_COMMIT_FILE)
        .partitionBy(column)
        .parquet(table)
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back."""
    path = session.scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sized(df: DataFrame, table: str, column: str, max_rows: int) -> None:
    """Write ``df`` partitioned by ``column`` with the least files of at most ``max_rows`` rows.

    Rows are numbered as they are scanned, and those of a value fill one file
    after another in that order. Where each file begins follows from counts of
    short runs of numbers; only in a run that two files share are the rows
    ranked. Every file has a task of its own, so no task sorts more than one
    file's rows, however large the input splits are.
    """
    # Numbers can differ from one evaluation to the next, so rows are numbered once and read back.
    numbered = _stored(df.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    ordered = numbered.withColumn("_run", F.expr(f"_id div {max(1, max_rows // 8)}"))
    earlier = Window.partitionBy(column).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.groupBy(column, "_run").agg(F.count(F.lit(1)).alias("_n"))
    runs = _stored(
        counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
            F.col(column).alias("_value"),
            F.col("_run").alias("_of_run"),
            F.expr(f"_before div {max_rows}").alias("_file"),
            (F.lit(max_rows) - F.col("_before") % max_rows).alias("_room"),
            "_n",
        ),
        "runs",
    )
    same = F.col(column).eqNullSafe(F.col("_value")) & (F.col("_run") == F.col("_of_run"))
    place = F.row_number().over(Window.partitionBy("_value", "_of_run").orderBy("_id"))
    shared = ordered.select(column, "_run", "_id").join(runs.where("_n > _room"), same)
    begins = shared.withColumn("_place", place).where("_place = _room + 1").select(
        F.col("_value").alias("_in_value"), F.col("_of_run").alias("_in_run"), F.col("_id").alias("_next")
    )
    # One row for each value, numbered through from the files of the values before it.
    files = runs.groupBy(F.col("_value").alias("_whole")).agg(F.max(F.col("_file") + (F.col("_n") > F.col("_room")).cast("long") + 1).alias("_files"))
    before = Window.orderBy("_whole").rowsBetween(Window.unboundedPreceding, -1)
    first = files.withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0)))
    places = _stored(
        runs.join(first, F.col("_value").eqNullSafe(F.col("_whole")))
        .join(begins, F.col("_value").eqNullSafe(F.col("_in_value")) & (F.col("_of_run") == F.col("_in_run")), "left")
        .select("_value", "_of_run", (F.col("_first") + F.col("_file")).cast("int").alias("_task"), "_next"),
        "places",
    )
    n_tasks = files.agg(F.sum("_files")).first()[0] or 1
    task = F.col("_task") + F.coalesce(F.col("_id") >= F.col("_next"), F.lit(False)).cast("int")
    (
        ordered.join(places, same)
        .repartitionById(int(n_tasks), task)
        .select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows)
        .options(**NO_COMMIT_FILE)
        .partitionBy(column)
        .parquet(table)
    )


def file_sizes(spark: SparkSession, table: str, column: str, schema: StructType) -> DataFrame:
    """Per partition value: rows, data files and rows of the largest file."""
    df = spark.read.schema(schema).parquet(table).select(column, F.col("_metadata.file_path").alias("_file"))
    per_file = df.groupBy(column, "_file").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(column).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.max("_rows").alias("max_file_rows"),
    )
