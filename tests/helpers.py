"""Builders for small raw feeds used by the unit tests.

All rows here and in the tests are made up for the tests; some are
deliberately malformed to exercise the cleaning rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.sources.raw import feed_schema

T0 = dt.datetime(2024, 1, 2, 6, 30, tzinfo=dt.timezone.utc)


def loaded(days: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def drop(feed: str, day: int = 0) -> str:
    date = (T0 + dt.timedelta(days=day)).date().isoformat()
    return f"raw/{feed}/dt={date}/{feed}-00.csv"


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, contractor_id, created_at, status, total_amount[, day])."""
    full = []
    for r in rows:
        day = r[5] if len(r) > 5 else 0
        full.append((r[0], r[1], r[2], r[3], r[4], None, drop("orders", day), loaded(day)))
    return spark.createDataFrame(full, feed_schema("order_feed"))


def items(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (item_id, order_id, product_id, quantity, unit_price[, day])."""
    full = []
    for r in rows:
        day = r[5] if len(r) > 5 else 0
        full.append((r[0], r[1], r[2], r[3], r[4], drop("order_items", day), loaded(day)))
    return spark.createDataFrame(full, feed_schema("order_items"))


def contractors(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (contractor_id, name, region, plan_type, created_at[, day])."""
    full = []
    for r in rows:
        day = r[5] if len(r) > 5 else 0
        full.append((r[0], r[1], r[2], r[3], r[4], drop("contractors", day), loaded(day)))
    return spark.createDataFrame(full, feed_schema("contractors"))


def completed(spark, specs: list[tuple[str, str, str, str]]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feeds from (order_id, contractor_id, date, status) specs, each order with one
    line equal to its total of 100.00; contractors C1..C9 on the starter plan."""
    o = orders(spark, [(oid, cid, f"{d} 10:00:00", st, "100.00") for oid, cid, d, st in specs])
    i = items(spark, [(f"I{oid}", oid, "P1", "1", "100.00") for oid, _, _, _ in specs])
    c = contractors(spark, [(f"C{n}", f"Shop {n}", "West", "starter", "2023-01-01") for n in range(1, 10)])
    return o, i, c
