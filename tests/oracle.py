"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("review_records", "product_records", "product_feed", "review_vectors", "search_requests")


def duck_connection(store: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{store}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def duck_rows(store: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(store)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, res.fetchall()


def assert_same(df, store: str, sql: str, digits: int = 6) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows and column names."""
    names, expected = duck_rows(store, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = df.collect()
    a, b = normalize(got, digits), normalize(expected, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)}; only in Spark: {only_spark}; "
            f"only in SQL: {only_sql}"
        )
    return len(got)
