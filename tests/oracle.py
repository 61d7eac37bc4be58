"""Comparing a query's rows with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return con


def _plain(x):
    """One form for values that Spark and DuckDB hand to pandas in different types."""
    if isinstance(x, (bytes, bytearray)):
        return x.hex()
    if isinstance(x, pd.Timestamp):
        return x.tz_convert(None) if x.tzinfo else x
    if isinstance(x, dt.date):
        return pd.Timestamp(x)
    return float(x) if isinstance(x, Decimal) else x


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        df[c] = df[c].astype(object).map(_plain)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(lambda x: (x is None, str(x)))).reset_index(drop=True)


def assert_matches_sql(result, sql: str, folder: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame ``result`` has exactly the rows of ``sql``."""
    got = result.toPandas()
    expected = duckdb_over(folder).sql(sql).df()
    cols = columns or list(got.columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a, b = _normal(got[cols]), _normal(expected[cols])
    for c in cols:
        mismatch = ~((a[c].isna() & b[c].isna()) | (a[c] == b[c]))
        assert not mismatch.any(), f"column {c} differs:\n{a[mismatch].head()}\n{b[mismatch].head()}"
    return len(got)
