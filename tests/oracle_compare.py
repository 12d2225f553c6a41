"""Comparing a Spark result with the same query in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = [
    "road_events",
    "invoice_lines",
    "movies",
    "ratings",
    "crime_reports",
    "crime_messages",
    "cart_probes",
    "rating_requests",
    "point_lookups",
    "documents",
]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6, ordered: bool = False):
    """Spark result equals the DuckDB result of ``sql``: same columns, same rows."""
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    assert spark_df.columns == duck_cols
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(x, digits) for x in r) for r in spark_rows] == [
            tuple(_norm(x, digits) for x in r) for r in duck_rows
        ]
    else:
        assert normalized(spark_rows, digits) == normalized(duck_rows, digits)
