"""The daily run of one logical date: readiness, aggregate to staging, gate, publish.

Each step may be run alone (as its own Spark application) or chained in one
session by ``daily_run``, which stops at the first failure. Writes replace
only the partition of the run date, so a rerun gives the same result and
leaves every other date alone; the completion marker is written last, after
the gate has passed, so readers never trust a partial or unchecked date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.operators import aggregate, quality, readiness
from daybatch.plans.reports import HeaderDriftError, require_clean_headers
from daybatch.sources import layout, markers, partitions
from daybatch.sources.raw import RawZone


class StepFailed(RuntimeError):
    """A step of the daily run failed; ``step`` names it."""

    def __init__(self, step: str, message: str):
        super().__init__(message)
        self.step = step


def ensure_ready(spark: SparkSession, zone: RawZone, run_date: str) -> DataFrame:
    """The readiness row of the date; raises when the raw slice has no visible object."""
    report = readiness.check_input_ready(spark, zone.listing, run_date)
    row = report.first()
    if not row["has_input"]:
        raise StepFailed("check_input_ready", f"no input for run_date={run_date}")
    return report


def aggregate_to_staging(spark: SparkSession, zone: RawZone, lake: str, run_date: str, salt: int = 1) -> DataFrame:
    """Aggregate one date into staging partition run_date=D and return the staged rows.

    Header drift fails the job before anything is written. The partition is
    replaced as a whole, so an empty slice leaves an empty partition rather
    than the rows of an earlier run.
    """
    try:
        require_clean_headers(zone.listing, [run_date])
    except HeaderDriftError as e:
        raise StepFailed("aggregate_to_staging", str(e)) from e
    agg = aggregate.daily_aggregate(zone.rows, run_date, salt)
    staging = layout.staging_table(lake)
    partitions.replace_partition(agg, staging, run_date)
    return partitions.read_partition(spark, staging, run_date)


def validate_staged_date(spark: SparkSession, lake: str, run_date: str, max_null_rate: float = 0.0) -> DataFrame:
    """The gate's one-row report for staged date D."""
    staged = partitions.read_stored(spark, layout.staging_table(lake), run_date)
    return quality.validate_date(spark, staged, run_date, max_null_rate)


def require_valid(spark: SparkSession, lake: str, run_date: str, max_null_rate: float = 0.0) -> DataFrame:
    """The gate's report of staged date D; raises when the gate fails, naming any missing columns."""
    report = validate_staged_date(spark, lake, run_date, max_null_rate)
    try:
        quality.require_columns(partitions.read_stored(spark, layout.staging_table(lake), run_date))
        quality.raise_if_failed(report.first())
    except quality.QualityError as e:
        raise StepFailed("validate_staged_date", str(e)) from e
    return report


def staged_report(spark: SparkSession, lake: str, max_null_rate: float = 0.0, dates: list[str] | None = None) -> DataFrame:
    """The gate's report of all staged dates, or some, each judged by the columns that its own files hold."""
    staging = layout.staging_table(lake)
    rows = partitions.read_table(spark, staging)
    if dates is not None:
        rows = rows.where(F.col("run_date").isin(dates))
    return quality.stored_gate(rows, partitions.stored_columns(spark, staging, dates), max_null_rate)


def publish_date(spark: SparkSession, lake: str, run_date: str) -> DataFrame:
    """Copy staged date D to curated, replacing that partition, then write its marker.

    The partition folder is overwritten as a whole, which removes the old
    marker before any new data lands; the new marker is created only after
    the data write has committed. A date missing from staging, or staged
    without a required column, is refused and nothing is changed.
    """
    staging, curated = layout.staging_table(lake), layout.curated_table(lake)
    staged = partitions.read_partition(spark, staging, run_date)
    if staged.limit(1).count() == 0:
        raise StepFailed("publish_date", f"run_date={run_date} is not staged")
    try:
        quality.require_stored_columns(staged_report(spark, lake, 1.0, [run_date]))
    except quality.QualityError as e:
        raise StepFailed("publish_date", str(e)) from e
    partitions.replace_partition(staged, curated, run_date)
    markers.mark(spark, curated, run_date)
    return partitions.read_partition(spark, curated, run_date)


def trusted_rows(spark: SparkSession, lake: str, run_date: str) -> DataFrame:
    """Curated rows of D that readers may trust: none unless D carries a marker."""
    curated = layout.curated_table(lake)
    marked = markers.list_markers(spark, curated).where(F.col("run_date") == F.lit(run_date))
    return markers.committed_rows(partitions.read_partition(spark, curated, run_date), marked)


def daily_run(
    spark: SparkSession, zone: RawZone, lake: str, run_date: str, salt: int = 1, max_null_rate: float = 0.0
) -> DataFrame:
    """Readiness, staging, gate and publication of one date in one session.

    Raises ``StepFailed`` at the first failing step, leaving curated data and
    markers as they were. Returns the published rows.
    """
    ensure_ready(spark, zone, run_date)
    aggregate_to_staging(spark, zone, lake, run_date, salt)
    require_valid(spark, lake, run_date, max_null_rate)
    return publish_date(spark, lake, run_date)


def daily_run_direct(
    spark: SparkSession, zone: RawZone, lake: str, run_date: str, salt: int = 1, max_null_rate: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Small-data variant: write the aggregate straight to curated, then gate it.

    Returns the curated rows of D and the gate report. A failed gate does
    not undo the write, but the date is marked only when the gate passes.
    """
    try:
        require_clean_headers(zone.listing, [run_date])
    except HeaderDriftError as e:
        raise StepFailed("aggregate_to_curated", str(e)) from e
    curated = layout.curated_table(lake)
    partitions.replace_partition(aggregate.daily_aggregate(zone.rows, run_date, salt), curated, run_date)
    written = partitions.read_partition(spark, curated, run_date)
    report = quality.validate_date(spark, written, run_date, max_null_rate)
    if report.first()["passed"]:
        markers.mark(spark, curated, run_date)
    return written, report
