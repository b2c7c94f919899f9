"""Warehouse marts: the order fact, the contractor dimension and the metrics mart.

Feeds re-send records: an order first landed as pending is re-sent with its
final status, a contractor is re-sent when its plan changes, a line is re-sent
with a corrected quantity. Each key therefore resolves to its newest version
(greatest ``_loaded_at``) before anything is counted.

Shape for scale:

* versions are resolved with one keyed aggregate (``max_by``), which combines
  map-side before the shuffle;
* line totals are aggregated per order *before* they meet the headers, so the
  join is one row per order on each side and both sides arrive hash-partitioned
  by ``order_id``;
* per-contractor activity is a plain aggregate with partial (map-side)
  aggregation, so a national account holding a large share of all orders never
  lands whole in one task;
* the mean gap between consecutive orders telescopes to
  ``(last - first) / (n - 1)``, so it needs no sort or window over a
  contractor's orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.numbers import cents, exact_ratio

DEFAULT_AS_OF = dt.date(2024, 6, 30)
# Variance above this (in dollars) flags a header as not reconciled with its lines.
AMOUNT_TOLERANCE = "0.01"

FACT_COLUMNS = [
    "order_id", "contractor_id", "created_at", "created_date", "created_month", "status",
    "is_completed", "is_cancelled", "is_pending", "order_total_amount", "calculated_total_amount",
    "amount_variance", "has_amount_discrepancy", "line_item_count", "total_units",
]


def newest_version(df: DataFrame, key: str, order_by: str = "_loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``.

    Distinct rows tied on ``order_by`` are resolved by the greatest remaining
    columns, compared in column order (nulls lowest), so reruns always keep
    the same row. Rows with a null key collapse into one null-key row. Column
    order is kept.
    """
    others = [c for c in df.columns if c not in (key, order_by)]
    ranked = F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in others])
    newest = df.groupBy(key).agg(F.max(ranked).alias("_newest"))
    picked = {c: F.col(f"_newest.{c}").alias(c) for c in others}
    picked[order_by] = F.col("_newest._order").alias(order_by)
    return newest.select(key, *[picked[c] for c in df.columns if c != key]).select(*df.columns)


def order_item_totals(stg_items: DataFrame) -> DataFrame:
    """Line count, units and line amount per order over the newest version of each line."""
    lines = newest_version(stg_items.select("item_id", "order_id", "quantity", "line_amount", "_loaded_at"), "item_id")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_item_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("line_amount").cast("decimal(18,2)").alias("calculated_total_amount"),
    )


def fct_orders(stg_orders: DataFrame, item_totals: DataFrame, tolerance: str = AMOUNT_TOLERANCE) -> DataFrame:
    """Order fact: the newest version of each staged order reconciled with its lines.

    Orders without lines get zero totals; lines without a header are left out.
    ``amount_variance`` is header minus lines, and ``has_amount_discrepancy``
    is ``|variance| > tolerance`` for every status.
    """
    headers = newest_version(
        stg_orders.select(
            "order_id", "contractor_id", "created_at", "created_date", "created_month", "status",
            "is_completed", "is_cancelled", "is_pending", "total_amount", "_loaded_at",
        ),
        "order_id",
    )
    joined = headers.join(item_totals, "order_id", "left")
    calculated = F.coalesce(F.col("calculated_total_amount"), F.lit(0).cast("decimal(18,2)"))
    variance = (F.col("total_amount") - calculated).cast("decimal(18,2)")
    return joined.select(
        "order_id", "contractor_id", "created_at", "created_date", "created_month", "status",
        "is_completed", "is_cancelled", "is_pending",
        F.col("total_amount").cast("decimal(18,2)").alias("order_total_amount"),
        calculated.cast("decimal(18,2)").alias("calculated_total_amount"),
        variance.alias("amount_variance"),
        (F.abs(variance) > F.lit(tolerance).cast("decimal(18,2)")).alias("has_amount_discrepancy"),
        F.coalesce(F.col("line_item_count"), F.lit(0)).cast("bigint").alias("line_item_count"),
        F.coalesce(F.col("total_units"), F.lit(0)).cast("bigint").alias("total_units"),
    )


def orders_through(fct: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Fact orders with a ``created_date`` on or before ``as_of`` (all dated orders when None)."""
    dated = fct.where(F.col("created_date").isNotNull())
    return dated if as_of is None else dated.where(F.col("created_date") <= F.lit(as_of))


def activity_status(days_since_last: Column) -> Column:
    """Activity band from days since the last completed order (null means none)."""
    return (
        F.when(days_since_last.isNull(), "never_ordered")
        .when(days_since_last <= 30, "active")
        .when(days_since_last <= 90, "at_risk")
        .otherwise("churned")
    )


def churn_risk(days_since_last: Column) -> Column:
    """True when a contractor has no completed order or the last is over 60 days old."""
    return F.when(days_since_last.isNull(), True).otherwise(days_since_last > 60)


def dim_contractors(stg_contractors: DataFrame, fct: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Contractor dimension: newest profile per contractor and its completed-order activity.

    Activity counts completed orders dated on or before ``as_of``; the five
    activity columns stay null (not zero) when there are none.
    """
    profiles = newest_version(
        stg_contractors.select(
            "contractor_id", "contractor_name", "region", "plan_type", "plan_tier", "created_date", "_loaded_at"
        ),
        "contractor_id",
    )
    activity = (
        orders_through(fct, as_of)
        .where(F.col("is_completed"))
        .groupBy("contractor_id")
        .agg(
            F.min("created_date").alias("first_order_date"),
            F.max("created_date").alias("last_order_date"),
            F.count(F.lit(1)).cast("bigint").alias("lifetime_order_count"),
            F.sum("order_total_amount").cast("decimal(18,2)").alias("lifetime_spend"),
        )
    )
    since_last = F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
    return profiles.join(activity, "contractor_id", "left").select(
        "contractor_id", "contractor_name", "region", "plan_type", "plan_tier",
        F.col("created_date").alias("contractor_created_date"),
        F.datediff(F.lit(as_of), F.col("created_date")).cast("int").alias("days_on_platform"),
        "first_order_date", "last_order_date", "lifetime_order_count", "lifetime_spend",
        since_last.alias("days_since_last_order"),
        churn_risk(since_last).alias("is_at_churn_risk"),
        activity_status(since_last).alias("activity_status"),
    )


def _mean_gap(first: Column, last: Column, n: Column) -> Column:
    return F.when(n >= 2, F.datediff(last, first).cast("double") / (n - 1).cast("double"))


def order_frequency(fct: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Mean days between consecutive completed orders, per contractor with at least two.

    Consecutive gaps of a date-sorted list sum to last minus first, so the mean
    is ``(last - first) / (n - 1)``: one aggregate, no sort. Same-day orders
    are gaps of 0, since each order counts.
    """
    stats = (
        orders_through(fct, as_of)
        .where(F.col("is_completed"))
        .groupBy("contractor_id")
        .agg(F.min("created_date").alias("first"), F.max("created_date").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    return stats.where(F.col("n") >= 2).select(
        "contractor_id", _mean_gap(F.col("first"), F.col("last"), F.col("n")).alias("avg_days_between_orders")
    )


def mart_contractor_metrics(dim: DataFrame, fct: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Contractor metrics mart: volume, spend, order value, cadence and cancellation rate.

    One row per dimension row. Fact orders dated after ``as_of`` or undated are
    ignored. The cadence column is the order-frequency mean, rounded, computed
    in the same aggregate as the other metrics.
    """
    completed = F.col("is_completed")
    zero_money = F.lit(0).cast("decimal(18,2)")
    metrics = (
        orders_through(fct, as_of)
        .groupBy("contractor_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            F.count(F.when(completed, 1)).cast("bigint").alias("completed_orders"),
            F.count(F.when(F.col("is_cancelled"), 1)).cast("bigint").alias("cancelled_orders"),
            F.sum(F.when(completed, F.col("order_total_amount"))).alias("completed_spend"),
            F.min(F.when(completed, F.col("order_total_amount"))).alias("min_order_amount"),
            F.max(F.when(completed, F.col("order_total_amount"))).alias("max_order_amount"),
            F.min(F.when(completed, F.col("created_date"))).alias("first_completed"),
            F.max(F.when(completed, F.col("created_date"))).alias("last_completed"),
            F.min("created_date").alias("first_order_date"),
            F.max("created_date").alias("last_order_date"),
        )
    )
    joined = dim.select(
        "contractor_id", "contractor_name", "region", "plan_type", "plan_tier", "contractor_created_date",
        "days_on_platform", "activity_status", "is_at_churn_risk", "days_since_last_order",
    ).join(metrics, "contractor_id", "left")
    total = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    done = F.coalesce(F.col("completed_orders"), F.lit(0)).cast("bigint")
    cancelled = F.coalesce(F.col("cancelled_orders"), F.lit(0)).cast("bigint")
    spend = F.coalesce(F.col("completed_spend"), zero_money).cast("decimal(18,2)")
    gap_days = F.datediff(F.col("last_completed"), F.col("first_completed"))
    return joined.select(
        "contractor_id", "contractor_name", "region", "plan_type", "plan_tier", "contractor_created_date",
        "days_on_platform", "activity_status", "is_at_churn_risk",
        total.alias("total_orders"),
        done.alias("completed_orders"),
        cancelled.alias("cancelled_orders"),
        spend.alias("total_spend"),
        F.col("min_order_amount").cast("decimal(18,2)").alias("min_order_amount"),
        F.col("max_order_amount").cast("decimal(18,2)").alias("max_order_amount"),
        exact_ratio(cents(spend), done * 100, 2, "decimal(18,2)").alias("avg_order_value"),
        F.when(done >= 2, exact_ratio(gap_days, done - 1, 1)).alias("avg_days_between_orders"),
        exact_ratio(cancelled * 100, total, 1).alias("cancellation_rate_pct"),
        "first_order_date", "last_order_date", "days_since_last_order",
    )
