"""Typing and classification of raw field values.

All rules here are Column expressions, so they stay inside whole-stage code
generation and are shared by every job that reads raw text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable amount: optional minus, digits, optionally a point and more digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# The one spelling that parses as not-a-number.
NAN_TEXT = "NaN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c) -> Column:
    """The amount text without surrounding spaces (tabs and other characters are kept)."""
    return F.trim(_col(c))


def amount_kind(c) -> Column:
    """'number', 'nan' or 'unparseable' for a non-null amount text; null for null."""
    t = amount_text(c)
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("string"))
        .when(t.rlike(NUMBER_PATTERN), F.lit("number"))
        .when(t == F.lit(NAN_TEXT), F.lit("nan"))
        .otherwise(F.lit("unparseable"))
    )


def amount_value(c) -> Column:
    """The amount as a double: its number, NaN for 'NaN', else null."""
    t = amount_text(c)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t == F.lit(NAN_TEXT), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def amount_parts(c) -> tuple[Column, Column]:
    """Whole part and fraction of the amount, both with its sign, for exact sums; null for NaN and bad text.

    Fractions keep 18 decimals. A whole part of over 38 digits fails the job.
    """
    t = amount_text(c)
    number = t.rlike(NUMBER_PATTERN)
    fraction = F.regexp_replace(t, r"^(-?)[0-9]+", "$10")
    return F.when(number, F.substring_index(t, ".", 1).cast("decimal(38,0)")), F.when(number, fraction.cast("decimal(28,18)"))


def joined_parts(whole: str, fraction: str) -> Column:
    """The sum of both parts with two decimals, halves rounded away from zero; more than 36 whole digits fail."""
    carried = F.floor(fraction).cast("decimal(20,0)")
    rest = (F.col(fraction) - carried).cast("decimal(20,18)")
    base = (F.col(whole) + carried).cast("decimal(38,2)")
    one = F.lit(1).cast("decimal(3,2)")
    below_zero = base + (one - F.round(one - rest, 2).cast("decimal(3,2)"))
    return F.when(base < 0, below_zero).otherwise(base + F.round(rest, 2).cast("decimal(3,2)")).cast("decimal(38,2)")


def is_visible(file_name) -> Column:
    """An object is visible unless its name starts with '_' or '.'."""
    n = _col(file_name)
    return ~(n.startswith("_") | n.startswith("."))


def is_data_file(file_name, size_bytes) -> Column:
    """A visible object with at least one byte."""
    return is_visible(file_name) & (_col(size_bytes) > 0)


def daily_cutoff(dt) -> Column:
    """02:00 on the day after the logical date, as TIMESTAMP_NTZ; null when the text is not a date."""
    day = F.to_date(F.try_to_timestamp(_col(dt), F.lit("yyyy-MM-dd")))
    return F.make_timestamp_ntz(
        F.year(F.date_add(day, 1)), F.month(F.date_add(day, 1)), F.dayofmonth(F.date_add(day, 1)),
        F.lit(2), F.lit(0), F.lit(0),
    )


def is_iso_date(c) -> Column:
    """True when the text is a valid calendar date written YYYY-MM-DD."""
    t = _col(c)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    return t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull() & (
        F.date_format(parsed, "yyyy-MM-dd") == t
    )
