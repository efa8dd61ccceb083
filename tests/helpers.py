"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["ledger", "upload_lines", "txn_events", "model_config", "category_caps", "whatif_requests"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{x:.6g}"))
        else:
            out.append((1, repr(x)))
    return tuple(out)


def close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b or str(a)[:19] == str(b)[:19]


def assert_same_rows(actual, expected, cols, rel=1e-6):
    """Order-insensitive comparison of two row lists with a relative float tolerance."""
    a = sorted([tuple(norm(x) for x in r) for r in actual], key=_sort_key)
    e = sorted([tuple(norm(x) for x in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert close(x, y, rel), f"column {c}: {ra} != {re_}"
