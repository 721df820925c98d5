"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    """A comparable form of one value: NULL-likes as None, floats rounded,
    dates and midnight timestamps as ISO dates, numpy scalars as Python ones."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as normalized tuples, in a total order (NULLs first)."""
    rows = [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is not None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    exp_cols = list(expected.columns)
    assert exp_cols == columns, (exp_cols, columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
