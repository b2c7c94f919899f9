"""Job-health alarms as streams over landed job-log and gauge files.

Lines can arrive days late and still count in the window of their time, so the
streams keep no expiring state. Each micro-batch is reduced to its own windows,
and these are merged into the stored ones: counts add up, maxima rise. Only the
days a batch touches are rewritten. The batch's number is stored in the same
step, so a batch that runs again after a failure counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.operators import alarms
from ledgerlark.plans.tables import StoredTable
from ledgerlark.session import use_utc

LOG_SCHEMA = "ts timestamp, job_name string, run_id long, level string, message string, received_at timestamp"
METRIC_SCHEMA = (
    "ts timestamp, job_name string, run_id long, metric_name string, elapsed_ms long, received_at timestamp"
)
DAY = "_day"


def merge_windows(table: StoredTable, windows: DataFrame, value: Column, notes: dict) -> None:
    """Merge a batch's windows into the stored ones; ``value`` combines those of one window."""
    windows = windows.withColumn(DAY, F.to_date("window_start")).persist()
    keys = [c for c in windows.columns if c not in ("failures", "max_elapsed_ms", "state")]
    days = [row[0] for row in windows.select(DAY).distinct().collect()]
    if table.exists():
        windows = windows.unionByName(table.read().where(F.col(DAY).isin(days)))
    merged = windows.groupBy(*keys).agg(value)
    table.replace_partitions(merged.select(*(c for c in windows.columns if c != "state")), days, notes)
    windows.unpersist()


def _start(
    spark: SparkSession,
    files: DataFrame,
    table: str,
    checkpoint: str,
    reduce: Callable[[DataFrame], DataFrame],
    value: Column,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = StoredTable(spark, table, partition_by=DAY)
        if batch_id > stored.store.version.notes.get(checkpoint, -1):
            merge_windows(stored, reduce(batch).drop("state"), value, {checkpoint: batch_id})

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def start_failure_alarm_stream(spark: SparkSession, logs: str, table: str, checkpoint: str) -> StreamingQuery:
    """Count ``Job failed`` lines per five-minute window from a folder of log files."""
    use_utc(spark)
    lines = spark.readStream.schema(LOG_SCHEMA).parquet(logs)
    return _start(spark, lines, table, checkpoint, alarms.failure_alarm, F.sum("failures").alias("failures"))


def start_duration_alarm_stream(spark: SparkSession, metrics: str, table: str, checkpoint: str) -> StreamingQuery:
    """Hourly maximum elapsed time per job from a folder of gauge files."""
    use_utc(spark)
    readings = spark.readStream.schema(METRIC_SCHEMA).parquet(metrics)
    highest = F.max("max_elapsed_ms").alias("max_elapsed_ms")
    return _start(spark, readings, table, checkpoint, alarms.duration_alarm, highest)


def read_alarms(spark: SparkSession, table: str) -> DataFrame:
    """The stored windows with their state."""
    windows = StoredTable(spark, table, partition_by=DAY).read().drop(DAY)
    return windows.withColumn("state", alarms.window_state(windows))
