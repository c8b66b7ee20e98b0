"""Property tests: the daily aggregate against a pure-Python brute force on random odd rows."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybatch.operators import aggregate

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")

ids = st.sampled_from(["e1", "e2", "e3", "E1", " e1", None])
cats = st.sampled_from(["books", "Books", "books ", "é", "é", "\tbooks", None])
amounts = st.sampled_from(["1.50", " 2", "-3.25", "NaN", "oops", "", "12,50", "1.2.3", None, "0", "7.", "+1"])
dates = st.sampled_from(["2026-06-01", "2026-06-02"])
rows = st.lists(st.tuples(dates, ids, cats, amounts), max_size=30)


def value(text):
    if text is None:
        return None
    t = text.strip(" ")
    if NUMBER.fullmatch(t):
        return float(t)
    return math.nan if t == "NaN" else None


def order_key(category, amount):
    """Least category (code points), then least amount with NaN after numbers; nulls last."""
    a = (2, 0.0) if amount is None else ((1, 0.0) if math.isnan(amount) else (0, amount))
    return (category is None, category or "", a)


def brute_force(data):
    kept = {}
    for dt, eid, cat, amt in data:
        cand = (cat, value(amt))
        key = (dt, eid)
        if key not in kept or order_key(*cand) < order_key(*kept[key]):
            kept[key] = cand
    out = {}
    for (dt, _), (cat, amt) in kept.items():
        cnt, vals = out.get((dt, cat), (0, []))
        out[(dt, cat)] = (cnt + 1, vals + ([amt] if amt is not None else []))
    result = {}
    for k, (cnt, vals) in out.items():
        total = None if not vals else (math.nan if any(math.isnan(v) for v in vals) else sum(vals))
        result[k] = (cnt, total)
    return result


def same_total(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, salt=st.sampled_from([1, 3, 16]))
def test_daily_aggregate_matches_brute_force(spark, data, salt):
    df = spark.createDataFrame(data, "dt string, event_id string, category string, amount string")
    got = {(r.run_date, r.category): (r.cnt, r.total) for r in aggregate.daily_aggregate_all_dates(df, salt).collect()}
    want = brute_force(data)
    assert got.keys() == want.keys()
    for k, (cnt, total) in want.items():
        assert got[k][0] == cnt and same_total(got[k][1], total), (k, got[k], (cnt, total))
