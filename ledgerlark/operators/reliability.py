"""How reliable the platform's batch jobs are, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.numbers import exact_ratio
from ledgerlark.operators.alarms import DURATION_LIMIT_MS

# A failed run logs a line that starts so; its cause follows, up to the first line break.
FAILURE_LINE = r"^Job failed: ([^\r\n]*)"


def job_reliability(logs: DataFrame, gauges: DataFrame, limit_ms: int = DURATION_LIMIT_MS) -> DataFrame:
    """Runs, failures with their most frequent cause, runaway runs and time lost, per job and month.

    Log lines reduce to one row per run and cause (none for other lines) before
    they meet the run times, so repeated lines and readings change nothing. A
    run counts in the month of its first line, once for each of its causes in
    the choice of the top one; equally frequent causes go by code point.
    """
    run = ["job_name", "run_id"]
    cause = F.when(F.col("message").rlike(FAILURE_LINE), F.regexp_extract("message", FAILURE_LINE, 1))
    lines = logs.groupBy(*run, cause.alias("cause")).agg(F.min("ts").alias("ts"))
    of_run = Window.partitionBy(*run)
    lines = lines.select(
        *run, "cause",
        F.to_date(F.trunc(F.min("ts").over(of_run), "month")).alias("month"),
        (F.count("cause").over(of_run) > 0).alias("failed"),
        (F.row_number().over(of_run.orderBy("cause")) == 1).alias("counts"),
    )
    times = gauges.where("elapsed_ms is not null").groupBy(*run).agg(F.max("elapsed_ms").alias("run_ms"))
    counted, run_ms = F.col("counts"), F.when(F.col("counts"), F.col("run_ms"))
    by_cause = lines.join(times, run, "left").groupBy("job_name", "month", "cause").agg(
        F.count_if(counted).alias("runs"),
        F.count_if(counted & F.col("failed")).alias("failed_runs"),
        F.count("*").alias("with_cause"),
        F.count_if(run_ms > limit_ms).alias("runaway_runs"),
        F.count(run_ms).alias("timed_runs"),
        F.sum(run_ms).alias("total_ms"),
        F.sum(F.when(F.col("failed"), run_ms)).alias("lost_ms"),
    )
    top = F.min(F.when(F.col("cause").isNotNull(), F.struct(-F.col("with_cause"), "cause")))
    sums = ["runs", "failed_runs", "runaway_runs", "timed_runs", "total_ms", "lost_ms"]
    monthly = by_cause.groupBy("job_name", "month").agg(*[F.sum(c).alias(c) for c in sums], top.cause.alias("top_cause"))
    return monthly.select(
        "job_name", "month", "runs", "failed_runs",
        exact_ratio(F.col("failed_runs") * 100, F.col("runs"), 1).alias("failure_rate_pct"),
        "top_cause", "runaway_runs",
        F.when(F.col("timed_runs") > 0, F.col("total_ms").cast("double") / F.col("timed_runs")).alias("avg_run_ms"),
        F.coalesce("lost_ms", F.lit(0)).cast("bigint").alias("lost_ms"),
    )
