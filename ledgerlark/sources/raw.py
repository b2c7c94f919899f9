"""Raw feeds of the order platform and the tables derived from them.

Three feeds land as daily drops: ``contractors``, ``order_feed`` (order
headers) and ``order_items`` (order lines). Every feed column is a nullable
string as landed, plus ``source_file`` (the drop path,
``raw/<feed>/dt=YYYY-MM-DD/<file>.csv``) and ``_loaded_at`` (the load time).

A feed is read either from a captured Parquet table (one table holding all
drops) or from a folder of CSV drops. Either way columns are taken by name, so a drop may order them as it
likes, and a declared column that it lacks reads as null
(``raw_schema_crawl`` reports how columns come and go across drops).
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.session import path_exists, use_utc

# The feed columns of each raw feed, in landed order.
FEED_COLUMNS = {
    "contractors": ["contractor_id", "name", "region", "plan_type", "created_at"],
    "order_feed": ["order_id", "contractor_id", "created_at", "status", "total_amount", "po_number"],
    "order_items": ["item_id", "order_id", "product_id", "quantity", "unit_price"],
}
LOAD_COLUMNS = ["source_file", "_loaded_at"]
#: What an unquoted empty field reads as before it becomes null; a quoted one stays an empty text.
UNQUOTED_EMPTY = "\x00"


def feed_schema(feed: str) -> T.StructType:
    """Declared schema of a raw feed: every feed column a nullable string, plus load columns."""
    if feed not in FEED_COLUMNS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(FEED_COLUMNS)}")
    fields = [T.StructField(name, T.StringType(), True) for name in FEED_COLUMNS[feed]]
    fields.append(T.StructField("source_file", T.StringType(), True))
    fields.append(T.StructField("_loaded_at", T.TimestampType(), True))
    return T.StructType(fields)


def conform_raw(df: DataFrame, feed: str) -> DataFrame:
    """Select a feed's declared columns in order, with declared types.

    Values are not trimmed or parsed: a string column stays the landed text.
    A declared column the input lacks becomes null.
    """
    schema = feed_schema(feed)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_raw_feed(spark: SparkSession, location: str, feed: str) -> DataFrame:
    """Load one raw feed exactly as landed, with its declared schema.

    ``location`` is either a Parquet table (file or folder) or a folder of CSV
    drops with header rows. A location that does not exist raises
    ``FileNotFoundError`` instead of yielding an empty table.
    """
    use_utc(spark)
    if not path_exists(spark, location):
        raise FileNotFoundError(f"raw feed {feed!r} not found at {location}")
    if location.rstrip("/").endswith(".parquet"):
        return conform_raw(spark.read.parquet(location), feed)
    return conform_raw(read_drops_by_name(spark, [location]), feed)


def list_drops(spark: SparkSession, *folders: str) -> list[str]:
    """Paths of all CSV drops below the given folders; one per drop, nothing is read of them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    return sorted(row.path for row in files.load(list(folders)).select("path").collect())


def read_header(spark: SparkSession, drop: str) -> tuple[str, ...]:
    """The column names in a CSV drop's first line; none for an empty file."""
    java = spark.sparkContext._jvm.java.io
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(drop)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        line = java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def drop_path(path: Column) -> Column:
    """A drop's path from the ``raw/`` root on when it has one, else the full path."""
    relative = F.regexp_extract(path, r"(raw/.*)$", 1)
    return F.when(relative != "", relative).otherwise(path)


def read_drops(spark: SparkSession, headers: dict[str, tuple[str, ...]]) -> DataFrame:
    """The rows of CSV drops, given with their headers, merged by column name.

    Drops with the same header are read together, so there is one read per
    layout, however many drops there are. Every column is text, null where a
    drop lacks it; white space, quotes and line breaks inside values stay. Adds
    ``source_file`` and, from the file's modification time, ``_loaded_at``.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for drop, header in headers.items():
        if header:
            by_header.setdefault(header, []).append(drop)
    merged = spark.createDataFrame([], "source_file string, _loaded_at timestamp")
    for header, drops in by_header.items():
        rows = (
            spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in header]))
            .options(header=True, multiLine=True, escape='"', nullValue=UNQUOTED_EMPTY)
            .csv(drops)
            .withColumn("source_file", drop_path(F.col("_metadata.file_path")))
            .withColumn("_loaded_at", F.col("_metadata.file_modification_time"))
        )
        merged = merged.unionByName(rows, allowMissingColumns=True)
    return merged.select(*(c for c in merged.columns if c not in LOAD_COLUMNS), *LOAD_COLUMNS)


def read_drops_by_name(spark: SparkSession, drops: list[str]) -> DataFrame:
    """All columns of the CSV drops below the given files or folders; see :func:`read_drops`."""
    if not drops:
        raise ValueError("no drops given")
    for path in drops:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"drop not found at {path}")
    return read_drops(spark, {drop: read_header(spark, drop) for drop in list_drops(spark, *drops)})


def is_single_file(spark: SparkSession, location: str) -> bool:
    """Whether a location is one file (not a folder of files)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(path).isFile())


def spread(df: DataFrame) -> DataFrame:
    """Spread a feed read from one unsplittable file across the session's cores.

    Cleaning parses text with regular expressions, so it is CPU-bound; a feed
    captured as a single file with one row group would otherwise be parsed by
    a single task. A round-robin repartition to the default parallelism fixes
    that. Callers apply it only to single-file captures: a folder of many
    files (as at scale) already yields enough splits and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores)


@dataclass
class RawTables:
    """The project's tables in one folder: ``<folder>/<name>.parquet``.

    Raw feeds are read with their declared schemas; operational tables
    (``job_log``, ``job_metrics``) and ``churn_outcomes`` as stored.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def feed(self, name: str) -> DataFrame:
        df = read_raw_feed(self.spark, self.path(name), name)
        return spread(df) if is_single_file(self.spark, self.path(name)) else df

    def table(self, name: str) -> DataFrame:
        use_utc(self.spark)
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def contractors(self) -> DataFrame:
        return self.feed("contractors")

    @cached_property
    def order_feed(self) -> DataFrame:
        return self.feed("order_feed")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.feed("order_items")

    @cached_property
    def job_log(self) -> DataFrame:
        return self.table("job_log")

    @cached_property
    def job_metrics(self) -> DataFrame:
        return self.table("job_metrics")

    @cached_property
    def churn_outcomes(self) -> DataFrame:
        return self.table("churn_outcomes")
