"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "event_rows",
    "raw_files",
    "staged_totals",
    "curated_totals",
    "curated_markers",
    "task_log_lines",
    "text_lines",
)


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.3f}")
    if isinstance(v, decimal.Decimal):
        return (1, f"{float(v):.3f}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.3f}")
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark frame equals the SQL result: same column names and the same multiset of rows."""
    res = con.sql(sql)
    want_cols = [d[0] for d in res.description]
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    want = res.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    want.sort(key=lambda r: tuple(_key(v) for v in r))
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:5]
