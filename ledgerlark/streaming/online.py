"""Churn features that follow every order as it arrives, changes or moves to another contractor.

Three tables are kept, each in hash buckets: the versions of every order,
totals per contractor and order day, and the feature row of every contractor
named by an order. A micro-batch takes the earlier version of each of its orders
out of the day totals and adds the newest one, then computes the features of
the contractors concerned from their days alone. It reads and rewrites only the
buckets it touches. To those of orders it just adds its newest versions, until
they have many parts. All three change together with the batch's number, so a
repeated batch or a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.bitmaps import with_keys
from ledgerlark.operators import cleaning, features
from ledgerlark.operators.marts import DEFAULT_AS_OF, newest_version
from ledgerlark.plans.tables import Store, StoredTable
from ledgerlark.streaming.features import BUCKET
from ledgerlark.streaming.ingest import drop_rows, read_drop_stream

# The order of these columns settles which of two versions with one load time is the newest, as in the fact.
VERSION = [
    "order_id", "contractor_id", "created_at", "created_date", "created_month", "status",
    "is_completed", "is_cancelled", "is_pending", "total_amount", "_loaded_at",
]
TOTALS = {"n_all": "bigint", "n_done": "bigint", "spend_done": "decimal(28,2)", "n_cancel": "bigint"}
ORDERS, DAYS, FEATURES = "orders", "days", "features"
#: Batches that may add to a bucket of orders before one rewrites it with the newest versions alone.
MOST_PARTS = 32


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _sums(signed: DataFrame) -> DataFrame:
    """Day totals added up; a day without any order left is gone."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()]
    return signed.groupBy("contractor_id", "created_date").agg(*sums).where("n_all > 0")


def _signed_days(orders: DataFrame, sign: int) -> DataFrame:
    """What each order adds to its contractor's day, or takes from it."""
    amounts = {
        "n_all": F.lit(1),
        "n_done": F.col("is_completed").cast("int"),
        "spend_done": F.when(F.col("is_completed"), F.col("total_amount")).otherwise(0),
        "n_cancel": F.col("is_cancelled").cast("int"),
    }
    return orders.where("created_date is not null").select(
        "contractor_id", "created_date", *[(amounts[n] * sign).cast(kind).alias(n) for n, kind in TOTALS.items()]
    )


def update_features(
    spark: SparkSession, root: str, raw_orders: DataFrame, dim: DataFrame, batch_id: int, snapshot: dt.date, buckets: int
) -> None:
    """Bring the three tables up to date with the raw order rows of one batch."""
    store = Store(spark, root)
    if batch_id <= store.version.notes.get("batch", -1):
        return
    schemas, folders = {}, {}

    def stored(name: str, like: DataFrame, touched: list[int]) -> DataFrame:
        table = StoredTable(spark, root, name, BUCKET)
        table.store = store
        return table.read_partitions(touched).drop(BUCKET) if table.exists() else like.limit(0)

    def replace(name: str, df: DataFrame, key: str, touched: list[int]) -> DataFrame:
        table = StoredTable(spark, root, name, BUCKET)
        table.store = store
        df = df.withColumn(BUCKET, _bucket(key, buckets))
        written = store.write(name, df, BUCKET)
        gone = set(table.partition_folders(touched))
        schemas[name] = df.schema.json()
        folders[name] = [f for f in table.folders() if f not in gone] + written
        return table.read_folders(written, df.schema).drop(BUCKET)

    def parts(name: str, touched: list[int]) -> int:
        table = StoredTable(spark, root, name, BUCKET)
        table.store = store
        return len(table.partition_folders(touched))

    def buckets_of(df: DataFrame, key: str) -> list[int]:
        return [row[0] for row in df.select(_bucket(key, buckets)).distinct().collect()]

    arrived = cleaning.stg_orders(raw_orders).select(*VERSION).persist()
    try:
        ids = arrived.select("order_id").distinct()
        touched = buckets_of(arrived, "order_id")
        known = stored(ORDERS, arrived, touched)
        earlier = newest_version(with_keys(known, ids, "order_id"), "order_id").persist()
        if parts(ORDERS, touched) < MOST_PARTS * len(touched):
            newest = replace(ORDERS, newest_version(earlier.unionByName(arrived), "order_id"), "order_id", [])
        else:
            orders = replace(ORDERS, newest_version(known.unionByName(arrived), "order_id"), "order_id", touched)
            newest = with_keys(orders, ids, "order_id")

        named = arrived.select("contractor_id").union(earlier.select("contractor_id")).distinct().persist()
        touched = buckets_of(named, "contractor_id")
        change = _signed_days(newest, 1).union(_signed_days(earlier, -1))
        days = replace(DAYS, _sums(stored(DAYS, change, touched).unionByName(change)), "contractor_id", touched)

        profiles = dim.join(named, "contractor_id", "left_semi")
        days = features.with_gaps(days.join(named, "contractor_id", "left_semi"))
        rows = features.churn_features(profiles, None, [snapshot], days)
        kept = stored(FEATURES, rows, touched).join(named.withColumnRenamed("contractor_id", "record_id"), "record_id", "left_anti")
        replace(FEATURES, kept.unionByName(rows), "record_id", touched)
        store.publish(schemas, folders, {"batch": batch_id})
        named.unpersist()
        earlier.unpersist()
    finally:
        arrived.unpersist()


def run_online_features(
    spark: SparkSession,
    landing: str,
    dim: DataFrame,
    root: str,
    file_format: str = "csv",
    snapshot: dt.date = DEFAULT_AS_OF,
    buckets: int = 16,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take up all order drops that have landed since the last run; ``dim`` gives the contractors' profiles."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_features(spark, root, drop_rows(spark, batch, "order_feed"), dim, batch_id, snapshot, buckets)

    stream = read_drop_stream(spark, landing, "order_feed", file_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_current_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per contractor that an order has named."""
    return StoredTable(spark, root, FEATURES, BUCKET).read().drop(BUCKET)
