"""Report jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame. The tables are:
``event_rows`` (raw CSV lines with file_path and dt), ``raw_files`` (the raw
zone listing), ``staged_totals`` and ``curated_totals`` (the daily aggregate
in staging and curated), ``curated_markers`` (the marker listing),
``task_log_lines`` (Spark event-log lines) and ``text_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.values import amount_value
from daybatch.operators import aggregate, dedup, joins, quality, readiness, resends, skew, tasklog
from daybatch.sources.markers import committed_rows
from daybatch.sources.raw import typed_rows
from daybatch.sources.tables import load


class HeaderDriftError(RuntimeError):
    """A data file's header differs from the fixed schema; the scan of its date fails."""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "event_rows")


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "raw_files")


def require_clean_headers(listing: DataFrame, dates: list[str]) -> None:
    """Fail when a data file of one of ``dates`` has a drifted header."""
    bad = (
        readiness.header_verdicts(listing.where(F.col("dt").isin(dates)))
        .where(F.col("verdict") != "ok")
        .select("file_path", "verdict")
        .collect()
    )
    if bad:
        raise HeaderDriftError(f"header drift in {len(bad)} files: {[(r.file_path, r.verdict) for r in bad]}")


# --- raw zone listing -------------------------------------------------------


def check_input_ready(spark: SparkSession, root: str, run_date: str = "2025-10-02") -> DataFrame:
    return readiness.check_input_ready(spark, _listing(spark, root), run_date)


def input_readiness(spark: SparkSession, root: str, start: str = "2025-09-01", end: str = "2025-10-30") -> DataFrame:
    return readiness.input_readiness(spark, _listing(spark, root), start, end)


def check_header(spark: SparkSession, root: str) -> DataFrame:
    return readiness.header_verdicts(_listing(spark, root))


def raw_conversion_left_out(spark: SparkSession, root: str) -> DataFrame:
    return readiness.conversion_left_out(_listing(spark, root), _rows(spark, root))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return readiness.late_file_report(_listing(spark, root), _rows(spark, root))


def slice_completeness_check(
    spark: SparkSession, root: str, start: str = "2025-09-01", end: str = "2025-10-30", min_ratio: float = 0.5
) -> DataFrame:
    return readiness.slice_completeness(spark, _listing(spark, root), _rows(spark, root), start, end, min_ratio)


def rerun_late_dates(spark: SparkSession, root: str) -> DataFrame:
    return readiness.rerun_late_dates(_listing(spark, root), load(spark, root, "curated_markers"))


def repair_unmarked_partitions(spark: SparkSession, root: str) -> DataFrame:
    return readiness.unmarked_partitions(load(spark, root, "curated_totals"), load(spark, root, "curated_markers"))


def publication_lag(spark: SparkSession, root: str) -> DataFrame:
    return readiness.publication_lag(_listing(spark, root), load(spark, root, "curated_markers"))


def date_status_report(spark: SparkSession, root: str, start: str = "2025-09-01", end: str = "2025-10-30") -> DataFrame:
    return readiness.date_status_report(
        spark,
        _listing(spark, root),
        load(spark, root, "staged_totals"),
        load(spark, root, "curated_totals"),
        load(spark, root, "curated_markers"),
        start,
        end,
    )


def join_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_file_metadata(_rows(spark, root), _listing(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return resends.redelivered_files(_rows(spark, root), _listing(spark, root))


def late_data_impact(spark: SparkSession, root: str) -> DataFrame:
    return resends.late_data_impact(_rows(spark, root), _listing(spark, root), load(spark, root, "curated_markers"))


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    return resends.event_version_history(_rows(spark, root), _listing(spark, root))


# --- raw rows ---------------------------------------------------------------


def read_raw_slice(spark: SparkSession, root: str, run_date: str = "2025-10-02") -> DataFrame:
    """One date's rows typed under the fixed schema; fails when a file of the date drifted."""
    require_clean_headers(_listing(spark, root), [run_date])
    return typed_rows(_rows(spark, root).where(F.col("dt") == F.lit(run_date)))


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_raw(_rows(spark, root), ["dt", "event_id"])


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_rows(
        _rows(spark, root).select("file_path", "dt", "event_id", "category", "amount", "channel")
    )


def count_sum_by_category(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.count_sum_by_category(_rows(spark, root))


def salted_count_sum(spark: SparkSession, root: str, salt: int = 16) -> DataFrame:
    return aggregate.salted_count_sum_by_category(_rows(spark, root), salt)


def cross_date_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dedup.cross_date_duplicates(_rows(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_report(_rows(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dedup.conflicting_duplicates(_rows(spark, root))


def quarantine_bad_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows (the clean side is ``quarantine_split``'s first frame)."""
    return quality.quarantine_split(_rows(spark, root))[1]


def hot_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return skew.hot_key_profile(_rows(spark, root))


def daily_aggregate(spark: SparkSession, root: str, run_date: str = "2025-10-02", salt: int = 1) -> DataFrame:
    return aggregate.daily_aggregate(_rows(spark, root), run_date, salt)


def daily_aggregate_all_dates(spark: SparkSession, root: str, salt: int = 1) -> DataFrame:
    return aggregate.daily_aggregate_all_dates(_rows(spark, root), salt)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.top_categories(aggregate.daily_aggregate_all_dates(_rows(spark, root)))


def monthly_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.monthly_category_totals(_rows(spark, root))


def exact_decimal_totals(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.exact_decimal_totals(_rows(spark, root))


def category_variant_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.category_variants(_rows(spark, root))


def _kept_for_date(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    one_day = _rows(spark, root).where(F.col("dt") == F.lit(run_date))
    typed = one_day.select("event_id", "category", amount_value("amount").alias("amount"))
    return dedup.dedup_by_key(typed, ["event_id"])


def salting_report(spark: SparkSession, root: str, run_date: str = "2025-10-02") -> DataFrame:
    return skew.salting_report(_kept_for_date(spark, root, run_date), (1, 8, 16))


def choose_salt(spark: SparkSession, root: str, run_date: str = "2025-10-02") -> DataFrame:
    return skew.choose_salt(_kept_for_date(spark, root, run_date), run_date)


def approx_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return skew.approx_distinct_events(_rows(spark, root))


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    return skew.approx_hot_keys(_rows(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return skew.approx_amount_quantiles(dedup.dedup_raw(_rows(spark, root)))


def sampled_category_shares(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """The draw of each row hashes its source file and row index, so any partitioning gives the same sample."""
    rows = _rows(spark, root).select(
        "dt", "category", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return skew.sampled_category_shares(rows, fraction, seed, ["_file", "_row"])


# --- staged and curated tables ----------------------------------------------


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """The per-column report; raises, naming the sorted missing columns, when any is absent."""
    staged = load(spark, root, "staged_totals")
    quality.require_columns(staged)
    return quality.check_columns(spark, staged)


def check_non_empty(spark: SparkSession, root: str, start: str = "2025-09-01", end: str = "2025-10-30") -> DataFrame:
    return quality.non_empty(spark, load(spark, root, "staged_totals"), start, end)


def check_null_rate(spark: SparkSession, root: str, max_null_rate: float = 0.0) -> DataFrame:
    return quality.null_rates(load(spark, root, "staged_totals"), max_null_rate)


def quality_gate(spark: SparkSession, root: str, max_null_rate: float = 0.05) -> DataFrame:
    return quality.gate_report(spark, load(spark, root, "staged_totals"), None, max_null_rate)


def validate_staged_date(
    spark: SparkSession, root: str, run_date: str = "2025-09-05", max_null_rate: float = 0.0
) -> DataFrame:
    staged = load(spark, root, "staged_totals").where(F.col("run_date") == F.lit(run_date))
    return quality.validate_date(spark, staged, run_date, max_null_rate)


def fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return quality.fingerprint(load(spark, root, "curated_totals"))


def curated_change_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.change_log(load(spark, root, "staged_totals"), load(spark, root, "curated_totals"))


def weekly_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """From the dates that readers may trust: those with a completion marker."""
    published = committed_rows(load(spark, root, "curated_totals"), load(spark, root, "curated_markers"))
    return aggregate.weekly_category_trend(published)


def compare_staged_curated(spark: SparkSession, root: str) -> DataFrame:
    return quality.compare_tables(load(spark, root, "staged_totals"), load(spark, root, "curated_totals"))


# --- event logs -------------------------------------------------------------


def _log_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "task_log_lines")


def task_skew_report(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.task_skew_report(_log_lines(spark, root))


def straggler_stages(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    return tasklog.straggler_stages(_log_lines(spark, root), threshold)


def failed_task_report(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.failed_task_report(_log_lines(spark, root))


def executor_load_report(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.executor_load_report(_log_lines(spark, root))


def executor_idle_report(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.executor_idle_report(_log_lines(spark, root))


def replay_run_sizes(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.replay_run_sizes(_log_lines(spark, root))


def salt_experiment_report(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.salt_experiment_report(_log_lines(spark, root))


def app_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return tasklog.app_run_summary(_log_lines(spark, root))
