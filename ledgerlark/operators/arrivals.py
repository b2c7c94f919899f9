"""How orders arrive: lateness of drops and time spent pending.

Both reports read the staged order versions (every re-send of an order), so
they describe the feed itself rather than the resolved fact. Versions are
grouped per order (a handful of rows each) before any report-level
aggregate, and approximate percentiles keep each month's summary mergeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.numbers import exact_ratio
from ledgerlark.functions.parse import drop_date


def late_drop_report(stg_orders: DataFrame) -> DataFrame:
    """Arrival delay of each order's first version, per order month.

    Delay is the first drop date minus the order date, in days. Reports the
    orders, the mean and the approximate 99th percentile delay, the largest
    delay and the share arriving more than one day late, which sizes how far
    back a daily rebuild must reach.
    """
    first = (
        stg_orders.where(F.col("created_date").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(drop_date("source_file")).alias("first_drop"),
            # The first-loaded version; ties take the earliest order date.
            F.min(F.struct("_loaded_at", "created_date")).alias("first_version"),
        )
        .withColumn("created_date", F.col("first_version.created_date"))
        .where(F.col("first_drop").isNotNull())
        .withColumn("delay_days", F.datediff("first_drop", "created_date"))
    )
    return (
        first.groupBy(F.trunc("created_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.sum("delay_days").alias("_delay_sum"),
            F.percentile_approx("delay_days", 0.99, 10000).cast("int").alias("p99_delay_days"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
            F.count(F.when(F.col("delay_days") > 1, 1)).alias("_late"),
        )
        .select(
            "order_month", "orders",
            exact_ratio(F.col("_delay_sum"), F.col("orders"), 2).alias("avg_delay_days"),
            "p99_delay_days", "max_delay_days",
            exact_ratio(F.col("_late") * 100, F.col("orders"), 1).alias("late_pct"),
        )
        .orderBy("order_month")
    )


def order_status_latency(stg_orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Days orders spend pending before their final status, per final-status month and region.

    An order counts when a version that is completed or cancelled is loaded after
    its first pending one; latency is the days between that pending load and the
    first such load. The final status is that of the newest completed or cancelled
    version. Orders are reduced per contractor and month before meeting the
    dimension.
    """
    pending_at = F.min(F.when(F.col("status") == "pending", F.col("_loaded_at"))).over(Window.partitionBy("order_id"))
    versions = stg_orders.select(
        "order_id", "contractor_id", "status", "_loaded_at", "created_month", pending_at.alias("pending_at")
    )
    settled = F.col("status").isin("completed", "cancelled") & (F.col("_loaded_at") > F.col("pending_at"))
    per_order = (
        versions.groupBy("order_id", "pending_at")
        .agg(
            F.min(F.when(settled, F.col("_loaded_at"))).alias("final_at"),
            F.max(F.when(settled, F.struct("_loaded_at", "status"))).alias("final"),
            # The newest version, ties broken by the greatest row as elsewhere.
            F.max(F.struct("_loaded_at", "contractor_id", "created_month")).alias("newest"),
        )
        .where(F.col("final_at").isNotNull())
        .select(
            F.col("newest.contractor_id").alias("contractor_id"),
            F.col("newest.created_month").alias("order_month"),
            F.col("final.status").alias("final_status"),
            F.datediff(F.to_date("final_at"), F.to_date("pending_at")).alias("latency_days"),
        )
    )
    per_contractor = per_order.groupBy("contractor_id", "order_month", "final_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latency_days").alias("days"), F.max("latency_days").alias("longest")
    )
    regional = per_contractor.join(dim.select("contractor_id", "region"), "contractor_id").groupBy(
        "order_month", "region", "final_status"
    ).agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("days").alias("_days"),
        F.max("longest").cast("int").alias("max_latency_days"),
    )
    return regional.select(
        "order_month", "region", "final_status", "orders",
        exact_ratio(F.col("_days"), F.col("orders"), 2).alias("avg_latency_days"),
        "max_latency_days",
    ).orderBy("order_month", F.col("region").asc_nulls_last(), "final_status")
