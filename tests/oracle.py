"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """Plain Python value; NULL and NaN both become None (pandas cannot tell them apart)."""
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (pd.Timestamp, float, int)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, (list, tuple)):
            return tuple(_norm(x) for x in seq)
        v = seq
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = sorted(_rows(got), key=_key), sorted(_rows(expected), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b, rel, abs_), f"{a} != {b}"
