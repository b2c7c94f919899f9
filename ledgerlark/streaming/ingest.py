"""Streaming ingest of raw drops into staging.

Each raw feed is read as a stream of drops and cleaned by the ingest rules;
every micro-batch is added to the feed's staging table together with its number,
so a stopped, restarted or repeated batch stages every drop exactly once. CSV
drops stream as a list of files. Each batch then reads its files by column
name, since a stream has one schema for good while drops change theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.operators import cleaning
from ledgerlark.plans.sinks import DEFAULT_STAGED_AT, STAGING_PARTITIONS
from ledgerlark.plans.tables import StoredTable
from ledgerlark.session import use_utc
from ledgerlark.sources.raw import conform_raw, feed_schema, read_drops, read_header

# Staging feed name for each raw feed, and its ingest cleaning.
STREAM_FEEDS = {
    "order_feed": ("orders", cleaning.ingest_orders),
    "contractors": ("contractors", cleaning.ingest_contractors),
    "order_items": ("order_items", cleaning.ingest_order_items),
}


#: What Spark can tell of a file; only the path is asked for, so contents aren't read here.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_drop_stream(
    spark: SparkSession, landing: str, feed: str, file_format: str = "csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw feed's landing folder as a stream of drops, for :func:`drop_rows`.

    Parquet drops stream their rows, CSV drops their paths. Files are taken
    oldest first.
    """
    use_utc(spark)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        files = reader.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.csv")
        return files.load(landing).select("path")
    return conform_raw(reader.schema(feed_schema(feed)).parquet(landing), feed)


def drop_rows(spark: SparkSession, batch: DataFrame, feed: str) -> DataFrame:
    """The raw rows of one micro-batch of a drop stream, with the declared schema."""
    if batch.columns != ["path"]:
        return batch
    drops = [row.path for row in batch.collect()]
    return conform_raw(read_drops(spark, {drop: read_header(spark, drop) for drop in drops}), feed)


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    feed: str,
    staging_root: str,
    checkpoint: str,
    file_format: str = "csv",
    now: dt.datetime = DEFAULT_STAGED_AT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream of one feed; with ``available_now`` it stops once caught up."""
    staged_name, clean = STREAM_FEEDS[feed]
    progress = f"{feed} from {checkpoint}"

    def stage(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(spark, staging_root, staged_name, STAGING_PARTITIONS[staged_name])
        if batch_id > table.store.version.notes.get(progress, -1):
            table.append(clean(drop_rows(spark, batch, feed), now), {progress: batch_id})

    drops = read_drop_stream(spark, landing, feed, file_format, max_files_per_trigger)
    writer = drops.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_until_caught_up(
    spark: SparkSession,
    landing: str,
    feed: str,
    staging_root: str,
    checkpoint: str,
    file_format: str = "csv",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run one feed's ingest stream until every landed drop is staged."""
    query = start_ingest_stream(
        spark, landing, feed, staging_root, checkpoint, file_format, max_files_per_trigger=max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
