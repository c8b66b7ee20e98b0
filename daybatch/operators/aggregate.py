"""Grouped counts and sums, salting of hot groups, and the daily aggregate.

Counts and sums are aggregated partially on the map side, so a hot category
sends one row per map task through the shuffle. Salting (two-stage
aggregation over ``salt`` buckets per group) is offered for equal results and
for balance experiments; it is off by default because partial aggregation
already bounds the shuffle of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybatch.functions.text import normal_form
from daybatch.functions.values import amount_parts, amount_value, is_iso_date, joined_parts
from daybatch.operators.dedup import dedup_by_key, least_row


def salt_bucket(key: str | Column, salt: int) -> Column:
    """A bucket in [0, salt) drawn from a hash of the row key, stable across reruns."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(salt)).cast("int")


def count_sum(df: DataFrame, keys: Sequence[str | Column], value: str = "amount") -> DataFrame:
    """Rows and sum of ``value`` per group; null is a group, null values are counted, not summed."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(value).alias("total"),
    )


def merge_count_sums(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts and sums of finer groups, as ``count_sum`` gives them, added up to groups of ``keys``."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("cnt", "total")])


def salted_count_sum(
    df: DataFrame, keys: Sequence[str], salt: int, value: str = "amount", salt_key: str = "event_id"
) -> DataFrame:
    """``count_sum`` with every group split into ``salt`` buckets first; any ``salt`` of 1 or less splits nothing."""
    if salt <= 1:
        return count_sum(df, keys, value)
    return merge_count_sums(count_sum(df, [*keys, salt_bucket(salt_key, salt)], value), keys)


def count_sum_by_category(rows: DataFrame) -> DataFrame:
    """Per date and category over raw rows, no dedup: rows and amount sum."""
    typed = rows.select("dt", "category", amount_value("amount").alias("amount"))
    return count_sum(typed, ["dt", "category"])


def salted_count_sum_by_category(rows: DataFrame, salt: int = 16) -> DataFrame:
    typed = rows.select("dt", "category", "event_id", amount_value("amount").alias("amount"))
    return salted_count_sum(typed, ["dt", "category"], salt)


def daily_aggregate_all_dates(rows: DataFrame, salt: int = 1) -> DataFrame:
    """Dedup per (dt, event_id), then count and sum per (dt, category).

    Equal to the daily aggregate run date by date, because the date is part of
    the dedup key: an id on two dates is kept on both.
    """
    typed = rows.select("dt", "event_id", "category", amount_value("amount").alias("amount"))
    kept = dedup_by_key(typed, ["dt", "event_id"])
    agg = salted_count_sum(kept, ["dt", "category"], salt)
    return agg.select("category", "cnt", "total", F.col("dt").alias("run_date"))


def tag_run_date(df: DataFrame, run_date: str, column: str = "run_date") -> DataFrame:
    """Add the logical date to every row as a constant."""
    return df.withColumn(column, F.lit(run_date))


def daily_aggregate(rows: DataFrame, run_date: str, salt: int = 1) -> DataFrame:
    """The flagship transform for one date: dedup by id, count and sum by category, tag the date."""
    one_day = rows.where(F.col("dt") == F.lit(run_date))
    typed = one_day.select("event_id", "category", amount_value("amount").alias("amount"))
    kept = dedup_by_key(typed, ["event_id"])
    agg = salted_count_sum(kept, ["category"], salt)
    return tag_run_date(agg.select("category", "cnt", "total"), run_date)


def monthly_category_totals(rows: DataFrame) -> DataFrame:
    """Monthly totals per category that count an event once a month, on its earliest date.

    Adding up daily totals counts an event again for every date it was resent
    on; ``daily_cnt`` is that larger count. Rows without an id can't be matched
    across dates and all stay. A category whose rows all count elsewhere stays
    with cnt 0.
    """
    typed = rows.select("dt", "event_id", "category", amount_value("amount").alias("amount"))
    daily = dedup_by_key(typed, ["dt", "event_id"]).withColumn("month", F.substring("dt", 1, 7))
    has_id = F.col("event_id").isNotNull()
    # An id's rows of a month are one per date, so a group is small; the many null ids are left out of it.
    earliest = F.min("dt").over(Window.partitionBy("month", "event_id"))
    marked = daily.where(has_id).withColumn("counts", F.col("dt") == earliest)
    every = marked.unionByName(daily.where(~has_id).withColumn("counts", F.lit(True)))
    return every.groupBy("month", "category").agg(
        F.count_if("counts").alias("cnt"),
        F.sum(F.when(F.col("counts"), F.col("amount"))).alias("total"),
        F.count(F.lit(1)).alias("daily_cnt"),
    )


def exact_decimal_totals(rows: DataFrame) -> DataFrame:
    """As the all-dates aggregate, with totals summed exactly and rounded once, to DECIMAL(38,2).

    Whole parts and fractions are summed apart, so amounts of up to 36 digits
    before the point count in full; a larger amount or total fails the job
    rather than going missing.
    """
    whole, fraction = amount_parts("amount")
    typed = rows.select(
        "dt", "event_id", "category", amount_value("amount").alias("amount"), whole.alias("whole"), fraction.alias("fraction")
    )
    row = least_row("category", "amount", F.col("whole"), F.col("fraction"))
    kept = typed.groupBy("dt", "event_id").agg(F.min(row).alias("row"))
    return (
        kept.groupBy("dt", F.col("row.c").alias("category"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("row.whole").alias("whole"), F.sum("row.fraction").alias("fraction"))
        .select("category", "cnt", joined_parts("whole", "fraction").alias("total"), F.col("dt").alias("run_date"))
    )


def weekly_category_trend(published: DataFrame) -> DataFrame:
    """Per week and category: events per published day, against the week before.

    ``published`` holds daily totals; a run_date that is no calendar date is
    left out. Weeks start on Monday and are averaged over the days that were
    published, so a missing date doesn't look like a fall. A category also has
    a row, with cnt 0, in the week after its last one.
    """
    monday = F.trunc(F.to_date(F.try_to_timestamp("run_date", F.lit("yyyy-MM-dd"))), "week")
    daily = published.where(is_iso_date("run_date")).groupBy(monday.alias("week"), "run_date", "category").agg(F.sum("cnt").alias("cnt"))
    days = daily.groupBy("week").agg(F.count_distinct("run_date").alias("days"))
    days_before = days.select(F.date_add("week", 7).alias("week"), F.col("days").alias("prev_days"))
    own = daily.select("week", "category", "cnt", F.lit(0).cast("long").alias("prev_cnt"))
    before = daily.select(F.date_add("week", 7).alias("week"), "category", F.lit(0).cast("long").alias("cnt"), F.col("cnt").alias("prev_cnt"))
    return (
        own.unionByName(before)
        .groupBy("week", "category")
        .agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
        .join(days, "week")
        .join(days_before, "week", "left")
        .select(
            F.date_format("week", "yyyy-MM-dd").alias("week"),
            "category",
            "days",
            "cnt",
            (F.col("cnt") / F.col("days")).alias("daily_cnt"),
            (F.col("prev_cnt") / F.col("prev_days")).alias("prev_daily_cnt"),
        )
        .withColumn("ratio", F.when(F.col("prev_daily_cnt") != 0, F.col("daily_cnt") / F.col("prev_daily_cnt")))
    )


def category_spellings(rows: DataFrame) -> DataFrame:
    """Every category as written, its normal form, and the form's most frequent spelling, ties to the least.

    One row per distinct non-null category: (category, norm, shown).
    """
    values = rows.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    forms = values.select("category", "n", normal_form("category").alias("norm"))
    shown = forms.groupBy("norm").agg(F.min(F.struct((-F.col("n")).alias("negated"), "category")).alias("most"))
    return forms.join(shown, "norm").select("category", "norm", F.col("most.category").alias("shown"))


def clean_daily_totals(rows: DataFrame, spellings: DataFrame, salt: int = 1) -> DataFrame:
    """The daily aggregate of every date with categories compared by their normal form.

    ``spellings`` are those of ``category_spellings``. The survivor of an event
    has the least normal form, then the least amount; each group shows the
    form's most frequent spelling.
    """
    formed = rows.join(spellings.select("category", "norm"), "category", "left").drop("category").withColumnRenamed("norm", "category")
    totals = daily_aggregate_all_dates(formed, salt).withColumnRenamed("category", "norm")
    return totals.join(spellings.select("norm", "shown").distinct(), "norm", "left").select(
        F.col("shown").alias("category"), "cnt", "total", "run_date"
    )


def top_categories(daily: DataFrame, k: int = 3) -> DataFrame:
    """The k leading categories of each date by count, then total, then name."""
    bad_total = F.col("total").isNull() | F.isnan("total")
    order = Window.partitionBy("run_date").orderBy(
        F.col("cnt").desc(),
        bad_total.asc(),
        F.col("total").desc(),
        F.col("category").asc_nulls_last(),
    )
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("run_date", F.col("rank").cast("int").alias("rank"), "category", "cnt", "total")
    )


# Word separators: space, tab, line feed, carriage return and form feed.
WORD_SEPARATORS = "[ \t\n\r\f]+"


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each word; words are maximal runs of non-separator characters."""
    words = lines.select(F.explode(F.split(F.col(text), WORD_SEPARATORS)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
