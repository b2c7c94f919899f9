"""The warehouse model chain, from raw feeds to stored marts.

``Warehouse`` reads the raw feeds of a tables folder once and exposes the
staging views, the order fact, the contractor dimension and the mart as
DataFrames. Nothing is computed until an action runs; each job picks the
pieces it needs and Catalyst prunes the rest (a report that never reads line
totals never scans the line feed).

The stored forms are built here too: the fact partitioned by
``created_month`` and kept current by upserts on ``order_id``, and the
dimension and mart replaced whole on every build.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.functions.parse import drop_date, trim_spaces
from ledgerlark.operators import cleaning, marts
from ledgerlark.plans.sinks import publish_table, upsert
from ledgerlark.plans.tables import StoredTable
from ledgerlark.session import new_run_folder, use_utc
from ledgerlark.sources.raw import RawTables

DEFAULT_AS_OF = dt.date(2024, 6, 30)
FACT_PARTITION = "created_month"


class Warehouse:
    """Staging views, fact, dimension and mart over one set of raw feeds."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        as_of: dt.date = DEFAULT_AS_OF,
        feeds: dict[str, DataFrame] | None = None,
    ):
        use_utc(spark)
        self.spark = spark
        self.as_of = as_of
        self._feeds = feeds
        self.raw = RawTables(spark, folder) if folder else None

    def feed(self, name: str) -> DataFrame:
        if self._feeds is not None:
            return self._feeds[name]
        return self.raw.feed(name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return cleaning.stg_orders(self.feed("order_feed"))

    @cached_property
    def stg_contractors(self) -> DataFrame:
        return cleaning.stg_contractors(self.feed("contractors"), self.as_of)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return cleaning.stg_order_items(self.feed("order_items"))

    @cached_property
    def order_item_totals(self) -> DataFrame:
        return marts.order_item_totals(self.stg_order_items)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.order_item_totals)

    @cached_property
    def dim_contractors(self) -> DataFrame:
        return marts.dim_contractors(self.stg_contractors, self.fct_orders, self.as_of)

    @cached_property
    def order_frequency(self) -> DataFrame:
        return marts.order_frequency(self.fct_orders, self.as_of)

    @cached_property
    def mart_contractor_metrics(self) -> DataFrame:
        return marts.mart_contractor_metrics(self.dim_contractors, self.fct_orders, self.as_of)

    def fct_orders_for(self, order_ids: DataFrame) -> DataFrame:
        """Fact rows of the given orders only, computed from all their versions and lines.

        Both staged feeds are semi-joined to the key list before any
        aggregation, so the work is proportional to the touched orders. Line
        versions are resolved over every version of the touched items, since
        a newer version of a line may belong to another order.
        """
        headers = self.stg_orders.join(order_ids, "order_id", "left_semi")
        item_ids = self.stg_order_items.join(order_ids, "order_id", "left_semi").select("item_id").distinct()
        lines = self.stg_order_items.join(item_ids, "item_id", "left_semi")
        totals = marts.order_item_totals(lines).join(order_ids, "order_id", "left_semi")
        return marts.fct_orders(headers, totals)

    def orders_of_items(self, item_rows: DataFrame) -> DataFrame:
        """Orders holding any staged version of the given lines' items."""
        item_ids = item_rows.select(trim_spaces("item_id").alias("item_id")).where(F.col("item_id").isNotNull()).distinct()
        return self.stg_order_items.join(item_ids, "item_id", "left_semi").select("order_id").distinct()


# ------------------------------------------------------------ stored models


def store_fct_orders(spark: SparkSession, fct: DataFrame, location: str) -> DataFrame:
    """Store the fact partitioned by ``created_month``, replacing earlier content."""
    table = StoredTable(spark, location, partition_by=FACT_PARTITION)
    table.replace(fct)
    return table.read()


def build_fct_orders(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build the order fact from a tables folder and store it; returns the stored fact."""
    w = Warehouse(spark, folder)
    return store_fct_orders(spark, w.fct_orders, location or new_run_folder(spark, "fct_orders"))


def build_dim_contractors(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build the contractor dimension and replace the stored one; returns it read back."""
    w = Warehouse(spark, folder)
    return publish_table(spark, w.dim_contractors, location or new_run_folder(spark, "dim_contractors"))


def build_mart(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build the metrics mart and replace the stored one; returns it read back."""
    w = Warehouse(spark, folder)
    return publish_table(spark, w.mart_contractor_metrics, location or new_run_folder(spark, "mart"))


def publish_dimension(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Publish the contractor dimension as a fully replaced table."""
    return build_dim_contractors(spark, folder, location)


def touched_orders(w: Warehouse, loaded_from: dt.datetime | None = None, drops: DataFrame | None = None) -> DataFrame:
    """Order ids with a staged header or line loaded at or after ``loaded_from``,
    or belonging to the given drops (``source_file`` values)."""
    headers = w.stg_orders.select("order_id", "source_file", "_loaded_at")
    lines = w.stg_order_items.select("item_id", "source_file", "_loaded_at")
    if loaded_from is not None:
        since = F.col("_loaded_at") >= F.lit(loaded_from).cast("timestamp")
        headers, lines = headers.where(since), lines.where(since)
    if drops is not None:
        headers = headers.join(F.broadcast(drops), "source_file", "left_semi")
        lines = lines.join(F.broadcast(drops), "source_file", "left_semi")
    # A line touches every order that holds a version of its item.
    return headers.select("order_id").unionByName(w.orders_of_items(lines)).distinct()


def upsert_fct_orders_demo(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Store the fact of everything loaded before ``cutoff``, then upsert the
    orders touched since; the result is the fact over all loads."""
    cutoff = cutoff or dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    use_utc(spark)
    full = Warehouse(spark, folder)
    early_feeds = {
        name: full.feed(name).where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp"))
        for name in ("order_feed", "order_items", "contractors")
    }
    early = Warehouse(spark, feeds=early_feeds)
    location = new_run_folder(spark, "fct_upsert")
    store_fct_orders(spark, early.fct_orders, location)
    batch = full.fct_orders_for(touched_orders(full, loaded_from=cutoff))
    return upsert(spark, location, batch, "order_id", FACT_PARTITION)


# ----------------------------------------------------------- nightly build


def _all_drops(w: Warehouse) -> DataFrame:
    return (
        w.feed("order_feed").select("source_file")
        .unionByName(w.feed("order_items").select("source_file"))
        .distinct()
    )


def warehouse_model_build(
    spark: SparkSession,
    folder: str | None,
    store_root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    feeds: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Nightly build: staging, the fact by upsert, then the dimension and the mart.

    The first run stores the whole fact. Later runs upsert only orders with a
    header or line in drops the fact has not absorbed yet (noted in the
    fact's store). The dimension is built from the stored fact and
    replaced; the mart from both, replaced. Returns the stored mart.
    """
    w = Warehouse(spark, folder, as_of, feeds)
    fact = StoredTable(spark, f"{store_root}/fct_orders", partition_by=FACT_PARTITION)
    # Drop paths: one per feed and day, small by construction.
    all_drops = {r[0] for r in _all_drops(w).collect()}
    if not fact.exists():
        fact.replace(w.fct_orders, {"drops": sorted(all_drops)})
    else:
        new = sorted(all_drops - set(fact.store.version.notes["drops"]))
        if new:
            drops = spark.createDataFrame([(d,) for d in new], "source_file string")
            batch = w.fct_orders_for(touched_orders(w, drops=drops))
            upsert(spark, fact.store.root, batch, "order_id", FACT_PARTITION, notes={"drops": sorted(all_drops)})
            fact.store.refresh()
    stored_fact = fact.read()
    dim = marts.dim_contractors(w.stg_contractors, stored_fact, as_of)
    stored_dim = publish_table(spark, dim, f"{store_root}/dim_contractors")
    mart = marts.mart_contractor_metrics(stored_dim, stored_fact, as_of)
    return publish_table(spark, mart, f"{store_root}/mart_contractor_metrics")


def warehouse_model_build_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return warehouse_model_build(spark, folder, store_root or new_run_folder(spark, "warehouse"))


# ------------------------------------------------------------- drop replay


def fact_rows_by_drop_date(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """For every order and every drop date that touches it, the order's fact
    row computed from all drops up to that date, with a ``drop_date`` column.

    Computed in one pass with windows per order, whose size is the order's
    handful of versions: the newest header so far is a running ``max_by``,
    and line totals so far are a running sum of per-version deltas (a re-sent
    line subtracts its previous version and adds the new one, also when it
    moves to another order).
    """
    header_cols = [
        "contractor_id", "created_at", "created_date", "created_month", "status",
        "is_completed", "is_cancelled", "is_pending", "total_amount",
    ]
    headers = stg_orders.select(
        "order_id",
        drop_date("source_file").alias("drop_date"),
        F.col("_loaded_at"),
        F.struct(*header_cols).alias("header"),
    ).where(F.col("drop_date").isNotNull())
    # Ties on load time resolve to the greatest header, as in ``marts.newest_version``.
    header_days = headers.groupBy("order_id", "drop_date").agg(
        F.max(F.struct(F.col("_loaded_at").alias("at"), F.col("header").alias("h"))).alias("best")
    )
    lines = stg_items.select(
        "item_id", "order_id", "quantity", "line_amount", "_loaded_at", drop_date("source_file").alias("drop_date")
    ).where(F.col("drop_date").isNotNull()).repartition("item_id").distinct()  # dealt once, for the window too
    by_item = Window.partitionBy("item_id").orderBy("_loaded_at", "order_id", "quantity", "line_amount", "drop_date")
    versions = lines.select(
        "*",
        F.lag("order_id").over(by_item).alias("prev_order"),
        F.lag("quantity").over(by_item).alias("prev_qty"),
        F.lag("line_amount").over(by_item).alias("prev_amount"),
        F.lag("item_id").over(by_item).isNotNull().alias("has_prev"),
    )
    zero = F.lit(0).cast("decimal(18,2)")
    adds = versions.select(
        "order_id", "drop_date", F.lit(1).alias("d_count"), F.col("quantity").cast("bigint").alias("d_units"),
        F.col("line_amount").cast("decimal(28,2)").alias("d_amount"),
    )
    removes = versions.where(F.col("has_prev")).select(
        F.col("prev_order").alias("order_id"), "drop_date", F.lit(-1).alias("d_count"),
        (-F.col("prev_qty")).cast("bigint").alias("d_units"),
        (zero - F.col("prev_amount")).cast("decimal(28,2)").alias("d_amount"),
    )
    line_days = adds.unionByName(removes).groupBy("order_id", "drop_date").agg(
        F.sum("d_count").alias("d_count"), F.sum("d_units").alias("d_units"), F.sum("d_amount").alias("d_amount")
    )
    days = header_days.join(line_days, ["order_id", "drop_date"], "full")
    so_far = Window.partitionBy("order_id").orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    state = days.select(
        "order_id",
        "drop_date",
        F.max(F.col("best")).over(so_far).alias("best"),
        F.sum(F.coalesce("d_count", F.lit(0))).over(so_far).alias("line_item_count"),
        F.sum(F.coalesce("d_units", F.lit(0))).over(so_far).alias("total_units"),
        F.sum(F.coalesce("d_amount", zero)).over(so_far).alias("calculated_total_amount"),
    ).where(F.col("best").isNotNull())
    h = "best.h."
    calculated = F.col("calculated_total_amount").cast("decimal(18,2)")
    variance = (F.col(h + "total_amount") - calculated).cast("decimal(18,2)")
    return state.select(
        "drop_date",
        "order_id",
        *[F.col(h + c).alias(c) for c in header_cols[:-1]],
        F.col(h + "total_amount").cast("decimal(18,2)").alias("order_total_amount"),
        calculated.alias("calculated_total_amount"),
        variance.alias("amount_variance"),
        (F.abs(variance) > F.lit(marts.AMOUNT_TOLERANCE).cast("decimal(18,2)")).alias("has_amount_discrepancy"),
        F.col("line_item_count").cast("bigint").alias("line_item_count"),
        F.col("total_units").cast("bigint").alias("total_units"),
    )


def replay_drops(w: Warehouse, location: str) -> DataFrame:
    """Replay order and line drops date by date through upserts, as daily builds would.

    At each drop date the orders with a header or line in that date's drops
    get their fact row as computed from all drops up to that date, upserted
    into the fact left by the previous date. All dates' rows are computed and
    stored in one distributed pass, a folder per date, which also makes their
    keys unique per date. A step reads and writes its own date's rows alone,
    however large the fact has become.
    """
    spark = w.spark
    rows = fact_rows_by_drop_date(w.stg_orders, w.stg_order_items)
    batches = new_run_folder(spark, "fct_replay_batches") + "/batches"
    rows.repartition("drop_date").write.partitionBy("drop_date").parquet(batches)
    days = spark.read.schema("drop_date date").parquet(batches).distinct()
    batch_schema = rows.drop("drop_date").schema
    fact = StoredTable(spark, location, partition_by=FACT_PARTITION)
    steps = (spark.read.schema(batch_schema).parquet(f"{batches}/drop_date={day}") for (day,) in sorted(days.collect()))
    fact.merge(steps, "order_id")
    return fact.read()


def fct_orders_drop_replay(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The order fact after the last drop of a tables folder, built one drop date at a time."""
    return replay_drops(Warehouse(spark, folder), location or new_run_folder(spark, "fct_replay"))
