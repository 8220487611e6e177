"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["statuses", "posts", "searches", "capture_lines", "curve_points", "date_series"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame) -> list:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "year") and hasattr(b, "year") and (hasattr(a, "hour") != hasattr(b, "hour")):
        return (a.date() if hasattr(a, "hour") else a) == (b.date() if hasattr(b, "hour") else b)
    if hasattr(a, "hour") and hasattr(b, "hour"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9,
                abs_tol: float = 1e-9, skip_columns=()):
    columns = spark_df.columns
    assert list(columns) == list(expected.columns), (list(columns), list(expected.columns))
    keep = [i for i, c in enumerate(columns) if c not in skip_columns]
    got_rows = [tuple(_norm(row[i]) for i in keep) for row in spark_df.collect()]
    exp_rows = [tuple(row[i] for i in keep) for row in _rows(expected)]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        exp_rows = sorted(exp_rows, key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert all(same(x, y, rel, abs_tol) for x, y in zip(g, e)), (g, e)
