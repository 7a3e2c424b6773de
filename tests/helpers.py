"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("",)
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    return ("s", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, dict) or isinstance(b, dict):
        return dict(a or {}) == dict(b or {})
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)}"
    def key(r):
        return tuple(_norm(v) for v in r)
    a, b = sorted(spark_rows, key=key), sorted(duck_rows, key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"{label}: width {len(ra)} vs {len(rb)}"
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"{label}: {ra} != {rb}"


def check_against_sql(df, root: str, sql: str, label: str = "") -> int:
    """Assert the DataFrame equals the statement's rows as a multiset; column
    names must agree too. Returns the row count."""
    con = duck(root)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"{label}: {df.columns} vs {rel.columns}"
    got, want = rows_of(df), rel.fetchall()
    assert_same_rows(got, want, label)
    return len(got)
