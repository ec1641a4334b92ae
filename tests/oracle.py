"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, float):
        return format(decimal.Decimal(repr(round(v, 10))).normalize(), "f")
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join("null" if x is None else str(_canon(x)) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_canon(x)}" for k, x in sorted(v.items())) + "}"
    return str(v)


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_canon(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_canon(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple("\x00" if v is None else v for v in row)


def assert_same(df, con, sql, float_cols=()):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    assert len(s_sorted) == len(d_sorted), f"row counts differ: {len(s_sorted)} vs {len(d_sorted)}"
    diffs = [(a, b) for a, b in zip(s_sorted, d_sorted) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
