"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "trending_responses", "category_responses", "landed_fetches", "ingestion_audit", "sync_ledger",
    "process_log", "video_state", "category_state", "trending_replica", "category_replica",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row) -> str:
    return repr(tuple(_norm(v) for v in row))


def assert_same(df, con, sql: str) -> None:
    """Same multiset of rows; floats agree to a relative 1e-9."""
    got_rows = sorted((tuple(r) for r in df.collect()), key=_key)
    want_rows = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)
    got = Counter(_key(r) for r in got_rows)
    want = Counter(_key(r) for r in want_rows)
    if got == want and all(_close(tuple(a), tuple(b)) for a, b in zip(got_rows, want_rows)):
        return
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    raise AssertionError(
        f"{sum(got.values())} rows vs {sum(want.values())} expected;\n  unexpected: {extra}\n  missing: {missing}"
    )
