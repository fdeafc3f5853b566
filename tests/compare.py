"""Compare a Spark result with an equivalent DuckDB query, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row, key_idx):
    return tuple("" if row[i] is None else str(row[i]) for i in key_idx)


def assert_matches_sql(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, key: list[str],
                       rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Same columns, same keys, equal values (doubles within tolerance). Returns the row count."""
    got_cols = result.columns
    rel_df = con.sql(sql)
    want_cols = rel_df.columns
    assert got_cols == want_cols, (got_cols, want_cols)
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    want = [tuple(_norm(v) for v in r) for r in rel_df.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    key_idx = [got_cols.index(k) for k in key]
    got_map = {_key(r, key_idx): r for r in got}
    want_map = {_key(r, key_idx): r for r in want}
    assert len(got_map) == len(got), "duplicate keys in result"
    assert got_map.keys() == want_map.keys(), sorted(set(got_map) ^ set(want_map))[:5]
    bad = []
    for k, w in want_map.items():
        g = got_map[k]
        for name, a, b in zip(got_cols, g, w):
            if not _close(a, b, rel, abs_tol):
                bad.append((k, name, a, b))
    assert not bad, bad[:10]
    return len(got)
