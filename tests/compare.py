"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("fretes_raw", "registros_api", "mapa_microrregiao")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    import os

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()], df.columns


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()], rel.columns


def assert_same(spark_df, con, sql, sort_cols=None):
    s_rows, s_cols = rows_of_spark(spark_df)
    d_rows, d_cols = rows_of_duck(con, sql)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    idx = [s_cols.index(c) for c in sort_cols] if sort_cols else list(range(len(s_cols)))
    s_sorted = sorted(s_rows, key=lambda r: _key([r[i] for i in idx]))
    d_sorted = sorted(d_rows, key=lambda r: _key([r[i] for i in idx]))
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted)
           if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def assert_rows_close(a_rows, b_rows):
    """Two row lists in the same order agree, doubles to a relative 1e-9."""
    assert len(a_rows) == len(b_rows), (len(a_rows), len(b_rows))
    for a, b in zip(a_rows, b_rows):
        assert all(_close(_norm(x), _norm(y), rel=1e-9) for x, y in zip(a, b)), (a, b)
