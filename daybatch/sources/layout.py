"""Paths of the lake: raw slices, staging and curated tables, markers."""

RAW_EVENTS = "raw/events"
STAGING = "staging/agg_by_category"
CURATED = "curated/agg_by_category"
SPELLINGS = "curated/category_spellings"
MARKER_NAME = "_SUCCESS"


def _root(lake: str) -> str:
    return lake.rstrip("/")


def raw_root(lake: str) -> str:
    return f"{_root(lake)}/{RAW_EVENTS}"


def raw_slice(lake: str, run_date: str) -> str:
    return f"{raw_root(lake)}/dt={run_date}"


def staging_table(lake: str) -> str:
    return f"{_root(lake)}/{STAGING}"


def curated_table(lake: str) -> str:
    return f"{_root(lake)}/{CURATED}"


def spellings_table(lake: str) -> str:
    return f"{_root(lake)}/{SPELLINGS}"


def partition_dir(table: str, value: str, column: str = "run_date") -> str:
    return f"{table.rstrip('/')}/{column}={value}"


def marker_path(table: str, value: str, column: str = "run_date") -> str:
    return f"{partition_dir(table, value, column)}/{MARKER_NAME}"
