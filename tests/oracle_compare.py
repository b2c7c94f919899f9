"""Compare a query's Spark result with its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["contractors", "order_feed", "order_items", "job_log", "job_metrics", "churn_outcomes"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, folder: str, sql: str) -> str | None:
    """None when equal as multisets (columns by name), else a short description."""
    cols, drows = duckdb_rows(folder, sql)
    scols = spark_df.columns
    if sorted(cols) != sorted(scols):
        return f"columns differ: spark={scols} duckdb={cols}"
    srows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, b = normalized(srows), normalized(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"{sum(a.values())} vs {sum(b.values())} rows; spark-only {only_s}; duckdb-only {only_d}"
