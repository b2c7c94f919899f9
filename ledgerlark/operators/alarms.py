"""Job-health alarms over the platform's job logs and run-time gauges.

Both alarms are tumbling-window aggregates on event time (``ts``), aligned to
the epoch in UTC. However late a line arrives, it counts in the window of its
``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE_PATTERN = "Job failed"
DURATION_LIMIT_MS = 3_600_000


def window_state(windows: DataFrame, limit_ms: int = DURATION_LIMIT_MS) -> Column:
    """State of each window: any failure raises the alarm, elapsed time only above the limit."""
    if "failures" in windows.columns:
        return F.lit("ALARM")
    return F.when(F.col("max_elapsed_ms") > limit_ms, "ALARM").otherwise("OK")


def failure_alarm(logs: DataFrame, pattern: str = FAILURE_PATTERN, period: str = "5 minutes") -> DataFrame:
    """Windows of ``period`` with at least one log line containing ``pattern``
    (case-sensitive, exact spacing), with the count and state ``ALARM``."""
    return (
        logs.where(F.col("message").contains(pattern))
        .groupBy(F.window("ts", period).alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "failures",
            F.lit("ALARM").alias("state"),
        )
    )


def duration_alarm(metrics: DataFrame, period: str = "1 hour", limit_ms: int = DURATION_LIMIT_MS) -> DataFrame:
    """Maximum elapsed time per job and window; ``ALARM`` when strictly above ``limit_ms``."""
    return (
        metrics.where(F.col("elapsed_ms").isNotNull())
        .groupBy("job_name", F.window("ts", period).alias("w"))
        .agg(F.max("elapsed_ms").cast("bigint").alias("max_elapsed_ms"))
        .select(
            "job_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "max_elapsed_ms",
            F.when(F.col("max_elapsed_ms") > limit_ms, "ALARM").otherwise("OK").alias("state"),
        )
    )
