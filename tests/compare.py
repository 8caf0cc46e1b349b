"""Compare a Spark result with a reference SQL result as row multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["sightings", "monthly_counts", "taxon_names", "areas", "area_stats", "countries", "sighting_observers"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _plain(value):
    if isinstance(value, Decimal):
        return float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    return value


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((0 if v is not None else 1, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9,
                     columns: list[str] | None = None) -> int:
    """Assert the DataFrame and the SQL give the same rows (any order)."""
    rel_ = con.sql(sql)
    want_cols = rel_.columns
    cols = columns or list(spark_df.columns)
    assert list(spark_df.columns) == list(want_cols), (spark_df.columns, want_cols)
    idx = [want_cols.index(c) for c in cols]
    got = [tuple(_plain(r[i]) for i in idx) for r in spark_df.collect()]
    want = [tuple(_plain(r[i]) for i in idx) for r in rel_.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)
    return len(got)
