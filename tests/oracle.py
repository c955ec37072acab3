"""Comparing a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from omnibus.sources.tables import TABLES


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, folder: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    got = spark_df.toPandas()
    want = run_sql(sql, folder)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert all(
            (x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1e-6 * max(1, abs(y)))
            for x, y in zip(a, b)
        ), f"{a} != {b}"
    return len(g)
