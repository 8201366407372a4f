"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import numbers

import duckdb
import pandas as pd

TABLES = ["fetch_runs", "catalogue_snapshots", "weather_responses", "country_dimension", "daily_weather"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return (4, str(bool(v)))
    if isinstance(v, numbers.Number):
        f = float(v)
        if math.isnan(f):
            return (0, "")
        return (1, round(f, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (2, tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.time() == datetime.time(0):
            return (3, v.date().isoformat())
        return (3, v.isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _close(a, b, tol):
    if a == b:
        return True
    if a[0] == b[0] == 1:
        return abs(a[1] - b[1]) <= tol
    if a[0] == b[0] == 2 and len(a[1]) == len(b[1]):
        return all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-6, ordered: bool = False):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g), sorted(w)
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
