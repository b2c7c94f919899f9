"""Writing results: load stamps, staging files, published tables, upserts and
the offline feature store.

All writes go through :mod:`ledgerlark.plans.tables`, so each is one atomic
commit: readers see the previous or the new content, and a failed run leaves
the previous content whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.plans.tables import CommitConflict, StoredTable

DEFAULT_STAGED_AT = dt.datetime(2024, 7, 1, 6, 30, 0, tzinfo=dt.timezone.utc)
# An upsert starts again this often when other writers commit before it.
UPSERT_ATTEMPTS = 10
# Staging layout: orders are partitioned by month, the other feeds are not.
STAGING_PARTITIONS = {"orders": "created_month", "contractors": None, "order_items": None}


class DuplicateKeyError(ValueError):
    """A batch repeats a key that must be unique."""


def stamp_load_time(df: DataFrame, now: dt.datetime = DEFAULT_STAGED_AT) -> DataFrame:
    """Every input row unchanged plus ``_staged_at = now``; an existing
    ``_staged_at`` column is replaced in place, not duplicated."""
    stamp = F.lit(now).cast("timestamp")
    if "_staged_at" in df.columns:
        return df.withColumn("_staged_at", stamp)
    return df.select("*", stamp.alias("_staged_at"))


def write_staging(spark: SparkSession, df: DataFrame, folder: str, feed: str) -> DataFrame:
    """Append a cleaned feed to its staging folder as Snappy Parquet and read
    the whole folder back. Orders are partitioned by ``created_month`` (null
    months in the null partition); the other feeds are unpartitioned."""
    table = StoredTable(spark, folder, feed, STAGING_PARTITIONS.get(feed))
    table.append(df)
    return table.read()


def publish_table(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Replace a table's whole content with ``df`` atomically and read it back.

    Earlier rows and columns, even of a different schema, are gone for
    readers; a failed run leaves the previous content readable.
    """
    table = StoredTable(spark, location)
    table.replace(df)
    return table.read()


def upsert(
    spark: SparkSession,
    location: str,
    batch: DataFrame,
    key: str = "order_id",
    partition_by: str = "created_month",
    read_back: bool = True,
    notes: dict | None = None,
) -> DataFrame | None:
    """Merge ``batch`` into a stored table by ``key`` and read the table back.

    Batch rows replace target rows with the same key; new keys are inserted;
    other rows stay. Only partitions holding a batch row or a replaced row
    are rewritten, so an order whose month changed moves, and a partition
    left empty disappears. When another writer commits first, the batch is
    merged again with what that one left. A batch with a repeated key is rejected before
    anything is written. Upserting the same batch twice equals doing it once.

    ``notes`` are stored with the merged rows. With ``read_back=False`` nothing
    is returned.
    """
    batch = batch.persist()
    try:
        # One pass over the batch: row count, distinct keys and its partition values
        # (one per month or date, small by construction).
        stats = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("keys"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
            F.collect_set(F.col(partition_by).cast("string")).alias("parts"),
            F.max(F.col(partition_by).isNull().cast("int")).alias("null_part"),
        ).first()
        if stats["rows"] != stats["keys"] + min(stats["null_keys"], 1) or stats["null_keys"] > 1:
            raise DuplicateKeyError(f"batch repeats a value of {key}")
        parts = set(stats["parts"]) | ({None} if stats["null_part"] else set())
        for attempt in range(UPSERT_ATTEMPTS):
            table = StoredTable(spark, location, partition_by=partition_by)
            if table.exists() and not parts and not notes:
                break
            try:
                merge_checked_batch(table, batch, key, parts | _replaced_partitions(table, batch, key), notes)
                break
            except CommitConflict:
                if attempt == UPSERT_ATTEMPTS - 1:
                    raise
        return StoredTable(spark, location, partition_by=partition_by).read() if read_back else None
    finally:
        batch.unpersist()


def merge_checked_batch(table: StoredTable, batch: DataFrame, key: str, touched: set, notes: dict | None = None) -> None:
    """Merge a batch whose keys are known to be unique into a partitioned table.

    ``touched`` names the partitions that hold a row of the batch or one that it
    replaces. Raises :class:`CommitConflict` when the table has changed since it
    was opened.
    """
    if not table.exists():
        table.replace_partitions(batch, [], notes)
        return
    kept = table.read_partitions(touched).join(batch.select(key), key, "left_anti")
    table.replace_partitions(kept.unionByName(batch), list(touched), notes)


def _replaced_partitions(table: StoredTable, batch: DataFrame, key: str) -> set:
    """Partitions of the stored rows that a batch replaces, as their folder text; one per month or date."""
    if not table.exists():
        return set()
    replaced = table.read().join(batch.select(key), key, "left_semi").select(F.col(table.partition_by).cast("string"))
    return {row[0] for row in replaced.distinct().collect()}


def append_feature_snapshots(spark: SparkSession, features: DataFrame, store: str) -> DataFrame:
    """Append feature rows to the offline store, partitioned by ``event_time``.

    Writing a date already stored replaces all of that date's rows; a write
    may add columns, which read back as null for earlier rows. Returns the
    store read back.
    """
    table = StoredTable(spark, store, partition_by="event_time")
    # Snapshot dates of one write: bounded by the caller's date list.
    dates = [row[0] for row in features.select("event_time").distinct().collect()]
    if table.exists():
        table.replace_partitions(features, dates)
    else:
        table.replace(features)
    return table.read()


def materialize(spark: SparkSession, df: DataFrame, target: str, kind: str = "table") -> DataFrame:
    """Publish a result as a session view (``kind="view"``, lazily recomputed)
    or as a fully replaced stored table at the location ``target``."""
    if kind == "view":
        df.createOrReplaceTempView(target)
        return spark.table(target)
    if kind == "table":
        return publish_table(spark, df, target)
    raise ValueError(f"unknown kind {kind!r}; expected 'view' or 'table'")
