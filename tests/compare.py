"""Helpers to compare result frames independent of row order."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "positions", "readings", "delta_messages", "delta_log_lines", "vessels", "vessel_edits",
    "broker_accounts", "topic_grants", "access_attempts", "geofences",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.datetime64) and np.isnat(v):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_datetime64()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).to_datetime64()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _key(r):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, rel=1e-9, abs_=1e-9,
    rounding_ties: float | None = None,
):
    """Same multiset of rows, floats within tolerance.

    With ``rounding_ties`` (the last rounded digit, e.g. 1e-4), a handful of
    rows may differ by that one digit: means that land on an exact rounding
    tie depend on summation order.
    """
    columns = columns or list(expected.columns)
    a = sorted(rows(actual, columns), key=_key)
    e = sorted(rows(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, abs_)]
    if rounding_ties is not None:
        near = [(x, y) for x, y in bad if _close(x, y, 0.0, rounding_ties * 1.000001)]
        assert len(near) <= max(2, len(a) // 500), f"{len(near)} rows differ by one rounded digit"
        bad = [b for b in bad if b not in near]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
