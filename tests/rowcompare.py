"""Comparing Spark results with DuckDB rows, order-insensitively and with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normal(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(normal(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(normal(v) for v in r) for r in con.execute(sql).fetchall()]


def same_value(a, b, rel=1e-9, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel=1e-9, tol=1e-9):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert same_value(a, e, rel, tol), f"row {i}: {a} != {e}"
