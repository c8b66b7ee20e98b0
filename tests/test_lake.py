"""Lake behaviour: CSV fidelity, header drift, partition replacement, markers, runs."""

import datetime
import gzip
import os

import pytest
from pyspark.sql import functions as F
from daybatch.operators import quality, readiness
from daybatch.schemas import AGG_SCHEMA
from daybatch.sources import layout, partitions

ROWS = "dt string, event_id string, category string, amount string"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_header_verdicts(spark):
    heads = ["event_id,category,amount", "Event_Id,CATEGORY,amount", "category,event_id,amount", "event_id,category", "event_id,category,amount,channel", None]
    listing = spark.createDataFrame(
        [(f"f{i}", "d", f"f{i}.csv", h, 10) for i, h in enumerate(heads)],
        "file_path string, dt string, file_name string, header string, size_bytes long",
    )
    out = [r.verdict for r in readiness.header_verdicts(listing).orderBy("file_path").collect()]
    assert out == ["ok", "ok", "order", "missing", "extra", "missing"]


def _agg(spark, rows):
    return spark.createDataFrame(rows, AGG_SCHEMA)


def test_overwrite_replaces_only_written_dates(spark, lake):
    table = layout.curated_table(lake)
    partitions.overwrite_partitions(_agg(spark, [("a", 1, 1.0, "2026-06-01"), ("b", 2, 2.0, "2026-06-02")]), table)
    partitions.overwrite_partitions(_agg(spark, [("c", 3, 3.0, "2026-06-02")]), table)
    partitions.overwrite_partitions(_agg(spark, [("c", 3, 3.0, "2026-06-02")]), table)
    partitions.overwrite_partitions(_agg(spark, []), table)
    rows = sorted(tuple(r) for r in partitions.read_table(spark, table).collect())
    assert rows == [("a", 1, 1.0, "2026-06-01"), ("c", 3, 3.0, "2026-06-02")]
    assert partitions.read_table(spark, table).schema["run_date"].dataType.simpleString() == "string"


def test_read_partition_keeps_non_iso_value_as_text(spark, lake):
    table = layout.staging_table(lake)
    partitions.overwrite_partitions(_agg(spark, [("a", 1, 1.0, "2025-10-5"), ("b", 1, 1.0, "2025-10-05")]), table)
    rows = partitions.read_partition(spark, table, "2025-10-5").collect()
    assert [r.category for r in rows] == ["a"]
    assert partitions.read_partition(spark, table, "2030-01-01").columns == ["category", "cnt", "total", "run_date"]


def test_size_output_fewest_files(spark, lake):
    df = spark.range(0, 250, numPartitions=4).select(
        F.when(F.col("id") < 230, F.lit("big")).otherwise(F.lit("small")).alias("dt"), F.col("id").cast("string").alias("event_id")
    )
    table = f"{lake}/sized"
    partitions.write_sized(df, table, "dt", 50)
    out = {r.dt: (r.rows, r.files, r.max_file_rows) for r in partitions.file_sizes(spark, table, "dt", df.schema).collect()}
    assert out == {"big": (230, 5, 50), "small": (20, 1, 20)}


def test_size_output_with_interleaved_values(spark, lake):
    df = spark.range(0, 1000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.lit("a")).otherwise(F.lit("b")).alias("dt"), F.col("id").cast("string").alias("event_id")
    )
    table = f"{lake}/sized2"
    partitions.write_sized(df, table, "dt", 64)
    out = {r.dt: (r.rows, r.files, r.max_file_rows) for r in partitions.file_sizes(spark, table, "dt", df.schema).collect()}
    assert out == {"a": (334, 6, 64), "b": (666, 11, 64)}
    back = spark.read.parquet(table)
    assert sorted(int(r.event_id) for r in back.collect()) == list(range(1000))


def test_sized_write_keeps_every_row_of_merged_input_and_null_values(spark, lake):
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("d"), F.col("id") % 3)).alias("dt"), F.col("id").cast("string").alias("event_id")
    ).repartition("event_id")
    partitions.write_sized(df, f"{lake}/sized", "dt", 400)
    written = spark.read.parquet(f"{lake}/sized")
    assert written.count() == written.select("event_id").distinct().count() == 3000
    assert written.filter("dt is null").count() == 1000


def test_gate_groups_the_staged_rows_once(spark, lake):
    partitions.overwrite_partitions(_agg(spark, [("a", 1, 1.0, "2026-06-01")]), layout.staging_table(lake))
    report = quality.gate_report(spark, partitions.read_table(spark, layout.staging_table(lake)))
    assert [tuple(r) for r in report.collect()] == [("2026-06-01", 1, 0.0, True, None)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_late_files_never_change_a_dates_completeness(spark):
    def landed(day, hour):
        return datetime.datetime(2026, 6, day, hour)

    files = [("1", "01", landed(1, 5), 10), ("2", "02", landed(3, 2), 30), ("3", "03", landed(3, 9), 9), ("3-late", "03", landed(4, 3), 50), ("5", "05", landed(5, 1), 40)]
    listing = spark.createDataFrame([(f, f"2026-06-{d}", at) for f, d, at, _ in files], "file_path string, dt string, landed_at timestamp_ntz")
    rows = spark.createDataFrame([(f,) for f, _, _, n in files for _ in range(n)], "file_path string")
    got = [tuple(r) for r in readiness.slice_completeness(spark, listing, rows, "2026-06-01", "2026-06-05").orderBy("run_date").collect()]
    assert got == [
        ("2026-06-01", 10, None, None, "no_baseline"),
        ("2026-06-02", 30, 10.0, 3.0, "complete"),
        ("2026-06-03", 9, 20.0, 0.45, "partial"),
        ("2026-06-04", 0, 30.0, 0.0, "missing"),  # the third's late file is known by now
        ("2026-06-05", 40, 30.0, 40 / 30, "complete"),
    ]


def test_sized_write_gives_every_file_a_task_and_sorts_no_input_split(spark, lake):
    df = spark.range(0, 20_000, numPartitions=2).select(
        F.concat(F.lit("d"), F.col("id") % 40).alias("dt"), F.col("id").cast("string").alias("event_id")
    )
    partitions.write_sized(df, f"{lake}/sized", "dt", 100)
    sized = partitions.file_sizes(spark, f"{lake}/sized", "dt", df.schema)
    assert {(r.rows, r.files, r.max_file_rows) for r in sized.collect()} == {(500, 5, 100)}
    # The number of a file's task is in its name; a task with two files would sort the rows of both.
    files = [f.rsplit("/", 1)[1] for f in spark.read.parquet(f"{lake}/sized").inputFiles()]
    assert len({f.split("-")[1] for f in files}) == len(files) == 200
