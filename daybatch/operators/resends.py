"""What events and files that arrive again, or late, change.

Rows meet the listing of their files, which tells when they arrived; Spark
picks the join by the listing's size. Copies are aggregated before each
shuffle, so an event resent very often costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybatch.functions.values import amount_value
from daybatch.operators.dedup import least_row
from daybatch.operators.readiness import latest_markers


def event_version_history(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The category and amount text of every event over time, one row per version.

    A version starts when the event first arrives and whenever it arrives with
    another state than before; a state that comes back is a new version. Of
    rows arriving at the same moment, the least category, then the least amount
    text counts, nulls last. Rows without an id have no history, and neither
    have rows of a file that isn't listed, whose arrival isn't known.
    """
    arrivals = (
        rows.where(F.col("event_id").isNotNull())
        .join(listing.select("file_path", "landed_at"), "file_path")
        .groupBy("event_id", "landed_at")
        .agg(F.min(least_row("category", "amount")).alias("state"))
    )
    in_time = Window.partitionBy("event_id").orderBy("landed_at")
    starts = arrivals.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "event_id",
        F.row_number().over(in_time).alias("version"),
        F.col("state.c").alias("category"),
        F.col("state.a").alias("amount"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def late_data_impact(rows: DataFrame, listing: DataFrame, markers: DataFrame) -> DataFrame:
    """Per category of each published date with late rows: its totals at publication and with all rows.

    A row is late when its file landed after the date's latest marker. Both
    results choose the survivor of each event anew, in one pass over the rows,
    so a late copy can move an event to another category.
    """
    files = listing.join(latest_markers(markers).withColumnRenamed("run_date", "dt"), "dt").select(
        "dt", "file_path", (F.col("landed_at") > F.col("marker_at")).alias("late")
    )
    # Only dates that a late file belongs to are read; the file may turn out to have no rows.
    touched = files.where("late").select("dt").distinct()
    typed = rows.join(files.join(touched, "dt", "left_semi").drop("dt"), "file_path").select(
        "dt", "event_id", "category", amount_value("amount").alias("amount"), "late"
    )
    row = least_row("category", "amount")
    kept = typed.groupBy("dt", "event_id").agg(
        F.min(F.when(~F.col("late"), row)).alias("then"), F.min(row).alias("now"), F.bool_or("late").alias("late")
    )
    sides = F.array(*[F.struct(F.lit(side == "then").alias("then"), F.col(side).alias("row")) for side in ("then", "now")])
    groups = (
        kept.select("dt", "late", F.explode(sides).alias("side"))
        .where(F.col("side.row").isNotNull())
        .groupBy(F.col("dt").alias("run_date"), F.col("side.row.c").alias("category"))
        .agg(
            F.count_if("side.then").alias("cnt_then"),
            F.sum(F.when(F.col("side.then"), F.col("side.row.a"))).alias("total_then"),
            F.count_if(~F.col("side.then")).alias("cnt_now"),
            F.sum(F.when(~F.col("side.then"), F.col("side.row.a"))).alias("total_now"),
            F.bool_or("late").alias("late"),
        )
    )
    any_late = F.max("late").over(Window.partitionBy("run_date"))
    return groups.withColumn("late", any_late).where("late").drop("late")


def redelivered_files(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per file with event ids: how many of them earlier files brought already, and which file it repeats most.

    Files are ordered by landing time, then path; one that isn't listed counts
    as the earliest. Ids held by the same files are counted together first, so
    a file delivered many times is compared once per set of files and not once
    per id. The list of an id's files has an entry for each file that holds it.
    """
    landed = listing.select("file_path", "landed_at")
    held = rows.where(F.col("event_id").isNotNull()).select("file_path", "event_id").distinct().join(landed, "file_path", "left")
    sets = (
        held.groupBy("event_id")
        .agg(F.array_sort(F.collect_list(F.struct("landed_at", "file_path"))).alias("files"))
        .groupBy("files")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("n", "files", F.posexplode("files").alias("place", "file"))
    )
    counts = sets.groupBy("file.file_path").agg(
        F.sum("n").alias("ids"), F.coalesce(F.sum(F.when(F.col("place") > 0, F.col("n"))), F.lit(0)).alias("resent_ids")
    )
    sources = (
        sets.where("place > 0")
        .select("n", F.col("file.file_path").alias("file_path"), F.explode(F.slice("files", 1, F.col("place"))).alias("source"))
        .groupBy("file_path", "source")
        .agg(F.sum("n").alias("shared"))
        .groupBy("file_path")
        .agg(F.min(F.struct((-F.col("shared")).alias("negated"), "source")).alias("most"))
    )
    return counts.join(sources, "file_path", "left").select(
        "file_path",
        "ids",
        "resent_ids",
        (F.col("resent_ids") / F.col("ids")).alias("resent_share"),
        F.col("most.source.file_path").alias("source_file"),
        F.coalesce(-F.col("most.negated"), F.lit(0)).alias("shared_ids"),
    )
