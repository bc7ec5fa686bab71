"""Order-insensitive comparison of a Spark result with a DuckDB query of the expected result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("collisions", "product_features", "baskets", "sku_catalog", "sweep_results")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = spark_df.collect()
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalize(got_rows), normalize(expected)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb, key=repr)[:limit]
    only_b = sorted(sb - sa, key=repr)[:limit]
    return f"rows spark={len(a)} sql={len(b)}; spark only {only_a}; sql only {only_b}"
