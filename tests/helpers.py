"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

SOURCE_TABLES = [
    "tracker_users", "tracker_spaces", "time_entries", "people", "payables", "receivables",
    "categories", "statement_tree", "bank_accounts", "installments", "sale_orders", "sale_details",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, digits: int = 12):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows),
                  key=lambda r: _key(tuple(_norm(x, 3) for x in r)))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-5):
    """Spark result and SQL result hold the same multiset of rows (floats within `rel`)."""
    got = normalise(spark_df.collect())
    rel_ = con.sql(sql)
    want = normalise(rel_.fetchall())
    assert list(spark_df.columns) == list(rel_.columns), (spark_df.columns, rel_.columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"\n got {g}\nwant {w}"
