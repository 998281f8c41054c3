"""Comparing Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("card_txn", "score_feed", "model_score", "fraud_model", "forest_node")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, f"{round(v, 6):.6f}"))
        elif isinstance(v, (datetime.datetime, datetime.date)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and the
    same rows as a multiset (floats within ``tol``, NaN equal to NaN)."""
    cols, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for c, x, y in zip(cols, g, e):
            assert _close(x, y, tol), (c, g, e)
    return len(got)
