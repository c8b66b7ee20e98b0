"""Reports over listings of the raw zone and of completion markers.

Listings are small (one row per object), but they grow with the number of
files; every report here is a grouping or a join that Spark distributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.functions.values import daily_cutoff, is_data_file, is_visible
from daybatch.operators.quality import date_range
from daybatch.schemas import RAW_COLUMNS


def _per_date(listing: DataFrame) -> DataFrame:
    vis = is_visible("file_name")
    return listing.groupBy(F.col("dt").alias("run_date")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(vis).alias("visible"),
        F.count_if(is_data_file("file_name", "size_bytes")).alias("data_files"),
        F.sum(F.when(vis, F.col("size_bytes")).otherwise(F.lit(0))).alias("bytes"),
        F.max(F.when(vis, F.col("landed_at"))).alias("last_landed"),
    )


def input_readiness(spark: SparkSession, listing: DataFrame, start: str, end: str) -> DataFrame:
    """Every calendar date of the range with what the raw zone holds for it."""
    zero = F.lit(0).cast("long")
    return (
        date_range(spark, start, end)
        .join(_per_date(listing), "run_date", "left")
        .select(
            "run_date",
            F.coalesce("objects", zero).alias("objects"),
            F.coalesce("visible", zero).alias("visible"),
            F.coalesce("data_files", zero).alias("data_files"),
            F.coalesce("bytes", zero).cast("long").alias("bytes"),
            (F.coalesce("visible", zero) > 0).alias("has_input"),
            (F.coalesce("data_files", zero) > 0).alias("has_data"),
            "last_landed",
        )
    )


def check_input_ready(spark: SparkSession, listing: DataFrame, run_date: str) -> DataFrame:
    """One row for the date: objects, visible objects, their bytes, and readiness.

    A date is ready when it holds a visible object, even a zero-byte one.
    """
    return input_readiness(spark, listing.where(F.col("dt") == F.lit(run_date)), run_date, run_date).select(
        "run_date", "objects", "visible", "bytes", "has_input"
    )


def header_verdicts(listing: DataFrame) -> DataFrame:
    """Verdict per visible, non-empty file: 'ok', 'missing', 'extra' or 'order'.

    Header names are split at commas and compared with the fixed schema
    ignoring letter case.
    """
    names = F.split(F.lower(F.col("header")), ",")
    expected = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    has_all = F.coalesce(
        F.array_contains(names, RAW_COLUMNS[0])
        & F.array_contains(names, RAW_COLUMNS[1])
        & F.array_contains(names, RAW_COLUMNS[2]),
        F.lit(False),
    )
    verdict = (
        F.when(~has_all, F.lit("missing"))
        .when(F.size(names) > len(RAW_COLUMNS), F.lit("extra"))
        .when(names != expected, F.lit("order"))
        .otherwise(F.lit("ok"))
    )
    return listing.where(is_data_file("file_name", "size_bytes")).select(
        "file_path", "dt", "header", verdict.alias("verdict")
    )


def missing_names(header: str = "header") -> Column:
    """The required columns that a header line lacks, in alphabetical order; all for a null one."""
    names = F.coalesce(F.split(F.lower(F.col(header)), ","), F.array().cast("array<string>"))
    return F.array_sort(F.array_except(F.array(*map(F.lit, RAW_COLUMNS)), names))


def drifted_dates(listing: DataFrame) -> DataFrame:
    """Dates holding at least one data file whose header is not 'ok'."""
    return header_verdicts(listing).where(F.col("verdict") != "ok").select("dt").distinct()


def conversion_left_out(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """The drifted files that keep their dates out of the typed table, with the rows that each date misses.

    A date is left out as a whole, so ``date_rows`` also counts the rows of its sound files.
    """
    drifted = header_verdicts(listing).where(F.col("verdict") != "ok")
    per_date = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("_rows"))
    return drifted.join(per_date, "dt", "left").select(
        "dt", "file_path", "header", "verdict", F.coalesce("_rows", F.lit(0)).cast("long").alias("date_rows")
    )


def late_file_report(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Data files landed after 02:00 of the day after their date, with their row counts."""
    cutoff = daily_cutoff("dt")
    late = listing.where(is_data_file("file_name", "size_bytes") & (F.col("landed_at") > cutoff)).select(
        "file_path",
        "dt",
        "landed_at",
        (F.timestamp_diff("MICROSECOND", cutoff, F.col("landed_at")) / F.lit(3.6e9)).alias("hours_late"),
    )
    per_file = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    return late.join(per_file, "file_path", "left").select(
        "file_path", "dt", "landed_at", "hours_late", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def latest_markers(markers: DataFrame) -> DataFrame:
    return markers.groupBy("run_date").agg(F.max("written_at").alias("marker_at"))


def rerun_late_dates(listing: DataFrame, markers: DataFrame) -> DataFrame:
    """Published dates whose raw slice received visible objects after the latest marker."""
    marked = latest_markers(markers)
    late = (
        listing.where(is_visible("file_name"))
        .join(marked, listing["dt"] == marked["run_date"])
        .where(F.col("landed_at") > F.col("marker_at"))
    )
    return late.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("late_files"),
        F.sum("size_bytes").cast("long").alias("late_bytes"),
        F.min("landed_at").alias("first_late"),
        F.max("marker_at").alias("marker_at"),
    )


def unmarked_partitions(curated: DataFrame, markers: DataFrame) -> DataFrame:
    """Curated dates without a marker ('unmarked') and markers without rows ('orphan_marker')."""
    data = curated.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    marked = markers.select("run_date").distinct().withColumn("_marked", F.lit(True))
    both = data.join(marked, "run_date", "full")
    problem = F.when(F.col("_marked").isNull(), F.lit("unmarked")).when(F.col("rows").isNull(), F.lit("orphan_marker"))
    return both.select("run_date", problem.alias("problem"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")).where(
        F.col("problem").isNotNull()
    )


def done_dates(curated: DataFrame, markers: DataFrame, listing: DataFrame) -> DataFrame:
    """Dates safely published: curated rows, and a marker newer than every raw object of the date."""
    has_rows = curated.select("run_date").distinct()
    newest_marker = latest_markers(markers)
    last_landed = listing.groupBy(F.col("dt").alias("run_date")).agg(F.max("landed_at").alias("_last"))
    return (
        has_rows.join(newest_marker, "run_date")
        .join(last_landed, "run_date", "left")
        .where(F.col("_last").isNull() | (F.col("marker_at") > F.col("_last")))
        .select("run_date")
    )


def publication_lag(listing: DataFrame, markers: DataFrame) -> DataFrame:
    """Per published date: latest marker, hours from the daily cut-off to it, and data files around it.

    A positive lag means the date was published after 02:00 of the next day;
    ``files_after_marker`` counts data files that landed after publication.
    """
    marked = latest_markers(markers)
    files = listing.where(is_data_file("file_name", "size_bytes")).select(
        F.col("dt").alias("run_date"), "landed_at"
    )
    joined = marked.join(files, "run_date", "left")
    per_date = joined.groupBy("run_date").agg(
        F.max("marker_at").alias("marker_at"),
        F.count("landed_at").alias("data_files"),
        F.count_if(F.col("landed_at") > F.col("marker_at")).alias("files_after_marker"),
        F.max("landed_at").alias("last_landed"),
    )
    cutoff = daily_cutoff("run_date")
    return per_date.select(
        "run_date",
        "marker_at",
        (F.timestamp_diff("MICROSECOND", cutoff, F.col("marker_at")) / F.lit(3.6e9)).alias("lag_hours"),
        "data_files",
        "files_after_marker",
        "last_landed",
    )


def date_status_report(
    spark: SparkSession,
    listing: DataFrame,
    staged: DataFrame,
    curated: DataFrame,
    markers: DataFrame,
    start: str,
    end: str,
) -> DataFrame:
    """Per calendar date: where it stands across the raw zone, staging, curated and markers.

    ``state`` names the furthest zone the date reached: 'published' (curated
    rows and a marker), 'stale' (published, then a visible object landed
    after the marker), 'orphan_marker' (a marker without rows), 'unmarked'
    (curated rows without marker), 'staged', 'bad_header' (a drifted data
    file), 'ready' (a visible object) or 'no_input'.
    """
    zero = F.lit(0).cast("long")
    raw = _per_date(listing).select("run_date", "visible", "data_files")
    drift = header_verdicts(listing).groupBy(F.col("dt").alias("run_date")).agg(
        F.count_if(F.col("verdict") != "ok").alias("bad_headers")
    )
    s = staged.groupBy("run_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    c = curated.groupBy("run_date").agg(F.count(F.lit(1)).alias("curated_rows"))
    m = latest_markers(markers)
    late = (
        listing.where(is_visible("file_name"))
        .join(m, listing["dt"] == m["run_date"])
        .where(F.col("landed_at") > F.col("marker_at"))
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("late_after_marker"))
    )
    joined = date_range(spark, start, end)
    for part in (raw, drift, s, c, m, late):
        joined = joined.join(part, "run_date", "left")
    cols = {
        "visible": F.coalesce("visible", zero),
        "data_files": F.coalesce("data_files", zero),
        "bad_headers": F.coalesce("bad_headers", zero),
        "staged_rows": F.coalesce("staged_rows", zero),
        "curated_rows": F.coalesce("curated_rows", zero),
        "late_after_marker": F.coalesce("late_after_marker", zero),
    }
    marked = F.col("marker_at").isNotNull()
    state = (
        F.when(marked & (cols["curated_rows"] > 0) & (cols["late_after_marker"] > 0), F.lit("stale"))
        .when(marked & (cols["curated_rows"] > 0), F.lit("published"))
        .when(marked, F.lit("orphan_marker"))
        .when(cols["curated_rows"] > 0, F.lit("unmarked"))
        .when(cols["staged_rows"] > 0, F.lit("staged"))
        .when(cols["bad_headers"] > 0, F.lit("bad_header"))
        .when(cols["visible"] > 0, F.lit("ready"))
        .otherwise(F.lit("no_input"))
    )
    return joined.select(
        "run_date",
        cols["visible"].cast("long").alias("visible"),
        cols["data_files"].cast("long").alias("data_files"),
        cols["bad_headers"].cast("long").alias("bad_headers"),
        cols["staged_rows"].cast("long").alias("staged_rows"),
        cols["curated_rows"].cast("long").alias("curated_rows"),
        "marker_at",
        cols["late_after_marker"].cast("long").alias("late_after_marker"),
        state.alias("state"),
    )


def slice_completeness(
    spark: SparkSession, listing: DataFrame, rows: DataFrame, start: str, end: str, min_ratio: float = 0.5, days: int = 7
) -> DataFrame:
    """Per calendar date: rows that had landed by its cut-off, against the median of the dates before it.

    Only what was known at that moment counts, for the date and for the latest
    ``days`` dates before it that had rows by then, so files that land later
    never change a date's row. Verdicts: 'missing' (no rows), 'no_baseline'
    (no earlier date), 'partial' (below ``min_ratio`` of the median), 'complete'.

    Rows are counted by file first. Each date then meets only the later dates
    of the range, and of those pairs the latest ``days`` stay.
    """
    landed = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).join(listing.select("file_path", "dt", "landed_at"), "file_path")
    calendar = date_range(spark, start, end)
    known = landed.where(F.col("landed_at") <= daily_cutoff("dt")).groupBy(F.col("dt").alias("run_date")).agg(F.sum("n").alias("rows"))
    # A date can be in the baseline of those after it from the first cut-off that its first file made.
    day = F.to_date(F.try_to_timestamp("dt", F.lit("yyyy-MM-dd")))
    made = F.to_date(F.col("first") - F.expr("INTERVAL 26 HOURS") - F.expr("INTERVAL 1 MICROSECOND"))
    first_day = F.greatest(F.date_add(day, 1), F.date_add(made, 1), F.to_date(F.lit(start)))
    last_day = F.to_date(F.lit(end))
    pairs = (
        landed.groupBy("dt").agg(F.min("landed_at").alias("first"))
        .where(day.isNotNull() & (first_day <= last_day))
        .select("dt", F.explode(F.sequence(first_day, last_day)).alias("_day"))
        .select("dt", F.date_format("_day", "yyyy-MM-dd").alias("run_date"))
    )
    latest = Window.partitionBy("run_date").orderBy(F.desc("dt"))
    chosen = pairs.withColumn("_turn", F.row_number().over(latest)).where(F.col("_turn") <= days)
    baseline = (
        chosen.join(landed, "dt")
        .where(F.col("landed_at") <= daily_cutoff("run_date"))
        .groupBy("run_date", "dt")
        .agg(F.sum("n").alias("n"))
        .groupBy("run_date")
        .agg(F.median("n").cast("double").alias("baseline"))
    )
    verdict = (
        F.when(F.col("rows") == 0, "missing").when(F.col("baseline").isNull(), "no_baseline").when(F.col("ratio") < min_ratio, "partial").otherwise("complete")
    )
    return (
        calendar.join(known, "run_date", "left")
        .join(baseline, "run_date", "left")
        .select("run_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "baseline")
        .withColumn("ratio", F.col("rows") / F.col("baseline"))
        .withColumn("verdict", verdict)
    )
