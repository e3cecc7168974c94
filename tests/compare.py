"""Comparing a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # DuckDB 2.0.0 concludes from column statistics that isnan() is false where a column does hold NaN.
    con.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel, abs_tol) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9,
                     ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    con = duckdb_over(tables_dir)
    rel_ = con.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    assert list(spark_df.columns) == list(rel_.columns), (spark_df.columns, rel_.columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"{g} != {w}"
