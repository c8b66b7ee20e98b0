"""Text helpers that Spark has no built-in for."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed normal form (NFC) of each value; null stays null."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normal_form(c: str) -> Column:
    """The text composed (NFC), without spaces and tabs around it, in lower case."""
    return F.lower(F.regexp_replace(nfc(F.col(c)), r"^[ \t]+|[ \t]+$", ""))
