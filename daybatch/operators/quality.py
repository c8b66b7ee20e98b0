"""The quality gate and reproducibility checks on staged or curated tables.

Checks run in a fixed order: required columns (schema only, no scan), at
least one row, then the category null rate against a threshold, where a rate
equal to the threshold passes. All metrics of all dates come from one
aggregation; only one small report row per date reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.text import normal_form
from daybatch.functions.values import amount_kind, amount_value

AGG_FIELDS = ("category", "cnt", "total", "run_date")

REQUIRED_COLUMNS: Mapping[str, str] = {
    "category": "string",
    "cnt": "bigint",
    "total": "double",
    "run_date": "string",
}


class QualityError(ValueError):
    """A quality check failed; ``check`` names the first failing one."""

    def __init__(self, check: str, message: str):
        super().__init__(message)
        self.check = check


def missing_columns(df: DataFrame, required: Mapping[str, str] = REQUIRED_COLUMNS) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: Mapping[str, str] = REQUIRED_COLUMNS) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise QualityError("missing_columns", f"quality gate failed: missing columns {missing}")


def check_columns(spark: SparkSession, df: DataFrame, required: Mapping[str, str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: present, actual Spark type, type matches."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(name, name in types, types.get(name), types.get(name) == want) for name, want in required.items()]
    schema = "column_name string, present boolean, actual_type string, type_ok boolean"
    return spark.createDataFrame(rows, schema)


def date_range(spark: SparkSession, start: str, end: str, name: str = "run_date") -> DataFrame:
    """Every calendar date from start to end, inclusive, as YYYY-MM-DD text."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("_d"))
    return days.select(F.date_format("_d", "yyyy-MM-dd").alias(name))


def non_empty(spark: SparkSession, staged: DataFrame, start: str, end: str) -> DataFrame:
    """Staged rows per calendar date of the range, flagging empty dates."""
    counts = staged.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    return (
        date_range(spark, start, end)
        .join(counts, "run_date", "left")
        .select("run_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        .withColumn("empty", F.col("rows") == 0)
    )


def null_rates(staged: DataFrame, max_null_rate: float = 0.0) -> DataFrame:
    """Per staged date: rows, null-category rows, their share, the per-event share, verdict."""
    null_cat = F.col("category").isNull()
    out = staged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_cat).alias("null_rows"),
        F.sum(F.when(null_cat, F.col("cnt")).otherwise(F.lit(0))).alias("_null_events"),
        F.sum("cnt").alias("_events"),
    )
    return out.select(
        "run_date",
        "rows",
        "null_rows",
        F.try_divide(F.col("null_rows"), F.col("rows")).cast("double").alias("null_rate"),
        F.when(F.col("_events") != 0, F.col("_null_events") / F.col("_events")).cast("double").alias(
            "event_null_rate"
        ),
        (F.try_divide(F.col("null_rows"), F.col("rows")) <= F.lit(max_null_rate)).alias("passed"),
    )


def gate_report(
    spark: SparkSession, staged: DataFrame, dates: DataFrame | None = None, max_null_rate: float = 0.0
) -> DataFrame:
    """The gate's verdict per date: rows, null_rate, passed, failed_check.

    ``dates`` (a one-column ``run_date`` frame) lists the dates to judge; by
    default every date present. A requested date without rows fails with
    'zero_rows'. A table missing a required column fails every date.
    """
    missing = missing_columns(staged)
    every_date = dates is None
    if every_date and missing:
        dates = staged.select("run_date").distinct() if "run_date" in staged.columns else spark.createDataFrame(
            [], "run_date string"
        )
    if missing:
        return dates.select(
            "run_date",
            F.lit(None).cast("long").alias("rows"),
            F.lit(None).cast("double").alias("null_rate"),
            F.lit(False).alias("passed"),
            F.lit("missing_columns").alias("failed_check"),
        )
    metrics = staged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("category").isNull()).alias("_nulls")
    )
    judged = metrics if every_date else dates.join(metrics, "run_date", "left")
    judged = judged.select(
        "run_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_nulls"
    )
    rate = F.when(F.col("rows") > 0, F.col("_nulls") / F.col("rows")).cast("double")
    failed = F.when(F.col("rows") == 0, F.lit("zero_rows")).when(rate > F.lit(max_null_rate), F.lit("null_rate"))
    return judged.select(
        "run_date",
        "rows",
        rate.alias("null_rate"),
        failed.isNull().alias("passed"),
        failed.alias("failed_check"),
    )


def stored_gate(
    rows: DataFrame, stored: DataFrame, max_null_rate: float = 0.0, required: Mapping[str, str] = REQUIRED_COLUMNS
) -> DataFrame:
    """The gate's verdict per date of ``stored``, each judged by the columns that its own files hold.

    ``rows`` are the table's rows under the fixed schema, ``stored`` gives each
    run_date with its columns. ``missing`` lists the required ones that the date
    lacks; without a category there is no null rate. Other columns do no harm.
    """
    missing = F.array_sort(F.array_except(F.array(*map(F.lit, required)), "columns"))
    counted = rows.groupBy(F.col("run_date").alias("_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("category").isNull()).alias("_nulls")
    )
    rate = F.when((F.col("rows") > 0) & ~F.array_contains("missing", "category"), F.col("_nulls") / F.col("rows"))
    failed = (
        F.when(F.size("missing") > 0, "missing_columns").when(F.col("rows") == 0, "zero_rows").when(F.col("null_rate") > max_null_rate, "null_rate")
    )
    return (
        stored.join(counted, F.col("run_date").eqNullSafe(F.col("_date")), "left")
        .select("run_date", missing.alias("missing"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_nulls")
        .withColumn("null_rate", rate)
        .select("run_date", "missing", "rows", "null_rate", failed.isNull().alias("passed"), failed.alias("failed_check"))
    )


def require_stored_columns(report: DataFrame) -> None:
    """Fail, naming the dates of a ``stored_gate`` report that lack columns, and which."""
    lacking = report.where(F.size("missing") > 0).select("run_date", "missing").orderBy("run_date").collect()
    if lacking:
        named = "; ".join(f"{r.run_date} lacks {', '.join(r.missing)}" for r in lacking)
        raise QualityError("missing_columns", f"quality gate failed: {named}")


def validate_date(spark: SparkSession, staged_date: DataFrame, run_date: str, max_null_rate: float = 0.0) -> DataFrame:
    """The one-row gate report of one date."""
    dates = spark.createDataFrame([(run_date,)], "run_date string")
    return gate_report(spark, staged_date, dates, max_null_rate)


def raise_if_failed(report_row) -> None:
    """Raise a ``QualityError`` naming the first failed check of a report row."""
    if report_row["passed"]:
        return
    check = report_row["failed_check"]
    messages = {
        "missing_columns": "quality gate failed: missing columns",
        "zero_rows": "quality gate failed: zero rows",
        "null_rate": f"quality gate failed: category null rate {report_row['null_rate']}",
    }
    raise QualityError(check, f"{messages.get(check, check)} for run_date={report_row['run_date']}")


def _encode(c: str) -> F.Column:
    """Field encoding that keeps nulls apart from text and column boundaries intact."""
    v = F.col(c).cast("string")
    return F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v))


def fingerprint(df: DataFrame, by: str = "run_date") -> DataFrame:
    """Per date: row count and an order-independent digest of the row multiset.

    Each row is encoded unambiguously and hashed with SHA-256; two 60-bit
    slices of the hash are summed as exact decimals, so repeated rows count
    and the digest does not depend on order or partitioning.
    """
    h = F.sha2(F.concat_ws("|", *[_encode(c) for c in df.columns]), 256)

    def part(start: int):
        return F.conv(F.substring(h, start, 15), 16, 10).cast("decimal(20,0)")

    hashed = df.select(F.col(by).alias("_by"), part(1).alias("_h1"), part(16).alias("_h2"))
    return hashed.groupBy(F.col("_by").alias(by)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.format_string("%s-%s", F.sum("_h1").cast("decimal(38,0)"), F.sum("_h2").cast("decimal(38,0)")).alias(
            "digest"
        ),
    )


def compare_tables(left: DataFrame, right: DataFrame, by: str = "run_date") -> DataFrame:
    """Per date: rows on each side and the multiset differences both ways.

    One aggregation over the union of both sides counts each distinct row on
    either side (grouping treats null = null and NaN = NaN), so no join runs.
    """
    cols = list(AGG_FIELDS)
    both = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = both.groupBy(*cols).agg(F.sum("_l").alias("_ln"), F.sum("_r").alias("_rn"))
    return per_row.groupBy(by).agg(
        F.sum("_ln").cast("long").alias("staged_rows"),
        F.sum("_rn").cast("long").alias("curated_rows"),
        F.sum(F.greatest(F.col("_ln") - F.col("_rn"), F.lit(0))).cast("long").alias("only_staged"),
        F.sum(F.greatest(F.col("_rn") - F.col("_ln"), F.lit(0))).cast("long").alias("only_curated"),
    ).withColumn("same", (F.col("only_staged") == 0) & (F.col("only_curated") == 0))



def quarantine_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into clean typed rows and quarantined rows with a reason."""
    kind = amount_kind("amount")
    marked = rows.withColumn("_kind", kind)
    bad = (F.col("_kind") == "nan") | (F.col("_kind") == "unparseable")
    clean = marked.where(~bad | F.col("_kind").isNull()).select(
        "file_path", "dt", "event_id", "category", amount_value("amount").alias("amount")
    )
    quarantined = marked.where(bad).select(
        "file_path",
        "dt",
        "event_id",
        "category",
        "amount",
        F.when(F.col("_kind") == "nan", F.lit("nan")).otherwise(F.lit("unparseable")).alias("reason"),
    )
    return clean, quarantined


def category_variants(rows: DataFrame) -> DataFrame:
    """Category values that differ only in case, surrounding blanks or Unicode form.

    Distinct raw values are found first (a partially aggregated grouping), so
    the Unicode normalisation, which Spark lacks as a built-in, runs in an
    Arrow-batched pandas UDF over distinct values only.
    """
    per_value = rows.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_value.withColumn("norm", normal_form("category"))
        .groupBy("norm")
        .agg(F.array_sort(F.collect_list("category")).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.size("variants") >= 2)
    )




def change_log(staged: DataFrame, curated: DataFrame) -> DataFrame:
    """Per date and category, how staging differs from curated: what a merge would change.

    Each side is first reduced to one row per (run_date, category) with its
    rows, count sum and total sum (NaN when any total is NaN, null when none
    is set), so repeated rows of a category are compared as one group. Groups
    equal on both sides are not listed; others are 'added' (staging only),
    'removed' (curated only) or 'changed'.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("run_date", "category").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.sum("cnt").alias(f"{tag}_cnt"),
            F.sum("total").alias(f"{tag}_total"),
        )

    s, c = side(staged, "staged"), side(curated, "curated")
    joined = s.join(c, [s["run_date"] == c["run_date"], s["category"].eqNullSafe(c["category"])], "full")
    same_total = (
        F.col("staged_total").eqNullSafe(F.col("curated_total"))
        | (F.isnan("staged_total") & F.isnan("curated_total"))
    )
    change = (
        F.when(F.col("curated_rows").isNull(), F.lit("added"))
        .when(F.col("staged_rows").isNull(), F.lit("removed"))
        .when(
            (F.col("staged_rows") != F.col("curated_rows"))
            | (F.col("staged_cnt") != F.col("curated_cnt"))
            | ~same_total,
            F.lit("changed"),
        )
    )
    return joined.select(
        F.coalesce(s["run_date"], c["run_date"]).alias("run_date"),
        F.when(s["run_date"].isNotNull(), s["category"]).otherwise(c["category"]).alias("category"),
        "staged_rows",
        "staged_cnt",
        "staged_total",
        "curated_rows",
        "curated_cnt",
        "curated_total",
        change.alias("change"),
    ).where(F.col("change").isNotNull())
