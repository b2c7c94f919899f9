"""Raw-feed and staging jobs: reading, crawling, cleaning, quarantining and
the daily ingest into staging."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.parse import DECIMAL_TEXT, INTEGER_TEXT, drop_date, iso_date, timestamp_strict, trim_spaces
from ledgerlark.operators import cleaning
from ledgerlark.plans.sinks import STAGING_PARTITIONS, DEFAULT_STAGED_AT, stamp_load_time, write_staging
from ledgerlark.plans.tables import Store, StoredTable
from ledgerlark.session import new_run_folder, use_utc
from ledgerlark.sources.raw import (
    FEED_COLUMNS,
    LOAD_COLUMNS,
    RawTables,
    list_drops,
    read_drops,
    read_header,
    read_raw_feed,
)

log = logging.getLogger(__name__)

# Staging feed name, raw table name and ingest cleaning of each feed.
INGEST_FEEDS = {
    "orders": ("order_feed", cleaning.ingest_orders),
    "contractors": ("contractors", cleaning.ingest_contractors),
    "order_items": ("order_items", cleaning.ingest_order_items),
}


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order feed exactly as landed, with its declared schema."""
    return read_raw_feed(spark, f"{folder.rstrip('/')}/order_feed.parquet", "order_feed")


# ---------------------------------------------------------------- schema crawl

# Candidate types of a raw column, most specific first.
CRAWL_TYPES = ["int", "bigint", "decimal", "date", "timestamp"]


def raw_schema_crawl(feeds: dict[str, DataFrame]) -> DataFrame:
    """Infer each raw feed column's type across its drops.

    Columns are unpivoted to (column, value) rows and aggregated per feed and
    column in one pass: drops where the column has values, the first and last
    such drop dates, and for each candidate type whether every non-null value
    (trimmed of spaces) matches it. An empty string matches only ``string``.
    """
    parts = []
    for feed, df in feeds.items():
        columns = [c for c in df.columns if c not in ("source_file", "_loaded_at")]
        long = df.select(
            "source_file",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
            ).alias("cell"),
        ).select(F.lit(feed).alias("feed"), "source_file", "cell.column_name", "cell.value")
        parts.append(long)
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    text = trim_spaces("value")
    present = F.col("value").isNotNull()
    matches = {
        "int": text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull(),
        "bigint": text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(),
        "decimal": text.rlike(DECIMAL_TEXT),
        "date": iso_date(text).isNotNull(),
        "timestamp": timestamp_strict(text).isNotNull(),
    }
    stats = cells.groupBy("feed", "column_name").agg(
        F.count_distinct(F.when(present, F.col("source_file"))).cast("bigint").alias("present_drops"),
        F.min(F.when(present, drop_date("source_file"))).alias("first_drop"),
        F.max(F.when(present, drop_date("source_file"))).alias("last_drop"),
        *[F.coalesce(F.bool_and(F.when(present, F.coalesce(m, F.lit(False)))), F.lit(True)).alias(f"is_{t}") for t, m in matches.items()],
    )
    inferred = F.lit("string")
    for t in reversed(CRAWL_TYPES):
        inferred = F.when(F.col(f"is_{t}"), F.lit(t)).otherwise(inferred)
    return stats.select("feed", "column_name", inferred.alias("inferred_type"), "present_drops", "first_drop", "last_drop")


def crawl_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl the three raw feeds of a tables folder."""
    raw = RawTables(spark, folder)
    return raw_schema_crawl({name: raw.feed(name) for name in FEED_COLUMNS})


# ------------------------------------------------------------ cleaning views


def ingest_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ingest_orders(RawTables(spark, folder).order_feed)


def ingest_contractors_view(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ingest_contractors(RawTables(spark, folder).contractors)


def ingest_order_items_view(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ingest_order_items(RawTables(spark, folder).order_items)


def stamp_contractors(spark: SparkSession, folder: str) -> DataFrame:
    """The raw contractor feed with a load stamp, as freshness checks read it."""
    return stamp_load_time(RawTables(spark, folder).contractors)


def cleaning_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_path_divergence(RawTables(spark, folder).order_feed)


def quarantine_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the raw order rows that staging cleaning drops to a quarantine
    table, with the rule that dropped each, and read it back. A rerun replaces it."""
    use_utc(spark)
    location = quarantine or new_run_folder(spark, "quarantine")
    rejects = cleaning.staging_rejects(RawTables(spark, folder).order_feed)
    table = StoredTable(spark, location, "order_rejects")
    table.replace(rejects)
    return table.read()


def write_staged_orders(spark: SparkSession, folder: str, staging: str | None = None) -> DataFrame:
    """Clean the order feed by the ingest rules and append it to a staging folder."""
    use_utc(spark)
    location = staging or new_run_folder(spark, "staging")
    return write_staging(spark, ingest_orders_view(spark, folder), location, "orders")


# ------------------------------------------------------------- ingest job


def staging_ingest(
    spark: SparkSession,
    raw_feeds: dict[str, DataFrame],
    staging_root: str,
    now: dt.datetime = DEFAULT_STAGED_AT,
    fail_before_commit: bool = False,
) -> DataFrame:
    """Clean and stage every drop no earlier run has committed; returns rows read and written per feed.

    ``raw_feeds`` maps the raw table names to their DataFrames. New drops are
    found with an anti-join against the list of drops staged before. Each
    feed's rows are written to folders that no reader sees yet; then one new
    version publishes those of all three feeds together with the drops they
    came from. It is refused if another run has staged anything meanwhile. A run that stops before that commit leaves
    nothing visible, so its restart stages each drop exactly once. A run
    without new drops writes nothing.
    """
    use_utc(spark)
    store = Store(spark, staging_root)
    done = store.version.notes.get("drops", {})
    schemas: dict[str, str] = {}
    folders: dict[str, list[str]] = {}
    drops: dict[str, list[str]] = {}
    counts: list[tuple[str, int, int]] = []
    for feed, (raw_name, clean) in INGEST_FEEDS.items():
        raw = raw_feeds[raw_name]
        known = spark.createDataFrame([(d,) for d in done.get(feed, ())], "source_file string")
        fresh = raw.join(known, "source_file", "left_anti").select(*raw.columns)
        # Rows per new drop: reads only the source_file column; one row per drop.
        per_drop = {r[0]: r[1] for r in fresh.groupBy("source_file").count().collect()}
        rows_written = 0
        if per_drop:
            table = StoredTable(spark, staging_root, feed, STAGING_PARTITIONS[feed])
            cleaned = clean(fresh, now)
            written = store.write(feed, cleaned, table.partition_by)
            rows_written = table.read_folders(written, cleaned.schema).count()
            folders[feed] = table.folders() + written
            schemas[feed] = table.merged_schema(cleaned)
            drops[feed] = sorted({*done.get(feed, ()), *per_drop} - {None})
        counts.append((feed, sum(per_drop.values()), rows_written))
    if fail_before_commit:
        raise RuntimeError("ingest stopped before its commit")
    if drops:
        store.publish(schemas, folders, {"drops": done | drops, "staged_at": now.isoformat()})
    return spark.createDataFrame(counts, "feed string, rows_read bigint, rows_written bigint")


def staging_ingest_job(spark: SparkSession, folder: str, staging_root: str | None = None) -> DataFrame:
    """The daily ingest job over a tables folder, into a staging root (a fresh one by default)."""
    raw = RawTables(spark, folder)
    root = staging_root or new_run_folder(spark, "staging")
    return staging_ingest(spark, {n: raw.feed(n) for n in FEED_COLUMNS}, root)


def read_staged(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """A staged feed as committed by ingest runs."""
    return StoredTable(spark, staging_root, feed, STAGING_PARTITIONS[feed]).read()



# --------------------------------------------------- drops of changing layout


def load_new_drops(
    spark: SparkSession, folder: str, root: str, name: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """Load the CSV drops below ``folder`` that ``name`` lacks, and return the whole table.

    Columns needn't be declared. One that a drop brings is added to the stored
    table, one that later drops lack stays and is null there, and places don't
    matter. Which column appeared or vanished with which drop is logged and
    kept in the store's notes. ``arrivals`` (source_file, _loaded_at) gives the
    drops' load times where the files' own times don't. Rows and drops are
    stored in one step, so no drop is loaded twice; a run that overlaps with
    another one is refused.
    """
    use_utc(spark)
    store = Store(spark, root)
    table = StoredTable(spark, root, name)
    known = store.version.notes.get(name, {"drops": [], "header": [], "changes": []})
    done = set(known["drops"])
    paths = {path[path.find("raw/") if "raw/" in path else 0 :]: path for path in list_drops(spark, folder)}
    headers = {drop: read_header(spark, paths[drop]) for drop in sorted(paths.keys() - done)}
    if headers:
        last, changes = known["header"], []
        for drop, header in headers.items():
            changes += [[drop, column, "appeared"] for column in header if column not in last]
            changes += [[drop, column, "vanished"] for column in last if column not in header]
            last = header or last
        for drop, column, change in changes:
            log.info("%s: column %s %s with %s", name, column, change, drop)
        rows = read_drops(spark, {paths[drop]: header for drop, header in headers.items()})
        if arrivals is not None:
            times = arrivals.select("source_file", F.col("_loaded_at").alias("_arrived"))
            rows = rows.join(times, "source_file", "left").withColumn("_loaded_at", F.coalesce("_arrived", "_loaded_at"))
            rows = rows.select(*(c for c in rows.columns if c not in ("_arrived", *LOAD_COLUMNS)), *LOAD_COLUMNS)
        notes = {"drops": sorted(done | headers.keys()), "header": last, "changes": known["changes"] + changes}
        schema, written = table.merged_schema(rows), store.write(name, rows, None)
        store.publish({name: schema}, {name: table.folders() + written}, {name: notes})
    loaded = StoredTable(spark, root, name).read()
    return loaded.select(*(c for c in loaded.columns if c not in LOAD_COLUMNS), *LOAD_COLUMNS)
