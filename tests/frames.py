"""Comparing a Spark result with rows from another engine."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (1, "")
    if isinstance(v, float):
        return (0, f"{v:.6g}") if math.isfinite(v) else (0, str(v))
    return (0, str(v))


def _plain(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if hasattr(x, "item") and not hasattr(x, "to_pydatetime"):
        x = x.item()
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, bool):
        return x
    if isinstance(x, datetime.date) and not isinstance(x, datetime.datetime):
        return pd.Timestamp(x)
    if isinstance(x, int):
        return float(x)
    return x


def sorted_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = _normalise(df[columns]).astype(object)
    rows = [tuple(_plain(x) for x in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _same(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo") and hasattr(a, "replace"):
        a = a.replace(tzinfo=None) if a.tzinfo is None else a.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        b = b.replace(tzinfo=None) if b.tzinfo is None else b.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    assert set(columns) <= set(actual.columns), f"missing columns {set(columns) - set(actual.columns)}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = sorted_rows(actual, columns), sorted_rows(expected, columns)
    bad = [(x, y) for x, y in zip(a, e) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
