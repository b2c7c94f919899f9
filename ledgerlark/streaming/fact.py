"""Keeping the stored order fact current from streamed order and line drops.

Each feed is read as a stream of drops. Every micro-batch

1. appends its raw rows to the feed's *seen* table (one atomic commit that
   also records the batch, so a replayed batch is not appended twice);
2. takes the order ids the batch touches;
3. recomputes those orders' fact rows from every header and line seen so far;
4. upserts them into the fact by ``order_id``.

The result after the streams catch up equals the fact over all drops,
whatever the batch boundaries, restarts, or whether a line arrives before its
header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.functions.parse import trim_spaces
from ledgerlark.plans.sinks import upsert
from ledgerlark.plans.tables import StoredTable
from ledgerlark.plans.warehouse import FACT_PARTITION, Warehouse
from ledgerlark.sources.raw import feed_schema
from ledgerlark.streaming.ingest import drop_rows, read_drop_stream

FACT_FEEDS = ("order_feed", "order_items")


def _seen(spark: SparkSession, store_root: str, feed: str) -> StoredTable:
    return StoredTable(spark, f"{store_root}/seen", feed)


def _seen_rows(spark: SparkSession, store_root: str, feed: str) -> DataFrame:
    table = _seen(spark, store_root, feed)
    if table.exists():
        return table.read()
    return spark.createDataFrame([], feed_schema(feed))


def fact_batch_handler(spark: SparkSession, store_root: str, feed: str):
    """The ``foreachBatch`` function of one feed's stream."""
    fact_location = f"{store_root}/fct_orders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = drop_rows(spark, batch, feed)
        seen = _seen(spark, store_root, feed)
        # A replayed batch (after a failure) is not appended twice; the upsert
        # below is idempotent, so it runs again in case the failure came after
        # the append and before the fact was updated.
        if batch_id > seen.store.version.notes.get(feed, -1):
            seen.append(batch, {feed: batch_id})
        touched = batch.select(trim_spaces("order_id").alias("order_id")).where(F.col("order_id").isNotNull())
        feeds = {
            "order_feed": _seen_rows(spark, store_root, "order_feed"),
            "order_items": _seen_rows(spark, store_root, "order_items"),
            "contractors": spark.createDataFrame([], feed_schema("contractors")),
        }
        w = Warehouse(spark, feeds=feeds)
        if feed == "order_items":
            # A re-sent line also touches the orders that held its earlier versions.
            touched = touched.unionByName(w.orders_of_items(batch))
        rows = w.fct_orders_for(touched.distinct())
        upsert(spark, fact_location, rows, "order_id", FACT_PARTITION)

    return handle


def start_fact_stream(
    spark: SparkSession,
    landing: str,
    feed: str,
    store_root: str,
    file_format: str = "csv",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start one feed's stream; it stops once every landed drop is processed."""
    stream = read_drop_stream(spark, landing, feed, file_format, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(fact_batch_handler(spark, store_root, feed))
        .option("checkpointLocation", f"{store_root}/_checkpoints/{feed}")
        .trigger(availableNow=True)
        .start()
    )


def run_fact_streams(
    spark: SparkSession,
    landings: dict[str, str],
    store_root: str,
    file_format: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the order and line streams until caught up; returns the stored fact."""
    for feed in FACT_FEEDS:
        query = start_fact_stream(spark, landings[feed], feed, store_root, file_format, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return read_fact(spark, store_root)


def read_fact(spark: SparkSession, store_root: str) -> DataFrame:
    return StoredTable(spark, f"{store_root}/fct_orders", partition_by=FACT_PARTITION).read()
