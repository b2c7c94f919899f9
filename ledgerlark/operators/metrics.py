"""Reporting queries over the order fact and the contractor dimension.

Every report aggregates before it joins wherever the semantics allow: orders
are first reduced to one row per contractor (with map-side partial
aggregation), and only that small table meets the dimension. A hot contractor
therefore never skews a join, and the join input shrinks from orders to
contractors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlark.functions.numbers import cents, exact_ratio
from ledgerlark.functions.parse import money
from ledgerlark.operators.marts import newest_version

DEFAULT_AS_OF = dt.date(2024, 6, 30)
RETENTION_WINDOWS = (30, 60, 90)


def month_start(day: dt.date, months_back: int = 0) -> dt.date:
    """First day of the month ``months_back`` months before ``day``'s month."""
    index = day.year * 12 + (day.month - 1) - months_back
    return dt.date(index // 12, index % 12 + 1, 1)


def _completed_dated(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("is_completed") & F.col("created_date").isNotNull())


def mrr_trend(fct: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Monthly completed revenue for the ``months`` months ending at ``as_of``.

    Months without completed orders are absent, and growth compares with the
    previous month present. The month filter is also stated on
    ``created_month`` so it prunes partitions of a stored fact.
    """
    start = month_start(as_of, months - 1)
    monthly = (
        _completed_dated(fct)
        .where(F.col("created_month").between(F.lit(start), F.lit(month_start(as_of))))
        .where(F.col("created_date").between(F.lit(start), F.lit(as_of)))
        .groupBy("created_month")
        .agg(
            F.sum("order_total_amount").cast("decimal(18,2)").alias("mrr"),
            F.count_distinct("contractor_id").cast("bigint").alias("active_contractors"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
        )
    )
    # At most ``months`` rows reach this window, so one partition is fine.
    previous = F.lag("mrr").over(Window.orderBy("created_month"))
    return monthly.select(
        F.date_format("created_month", "yyyy-MM").alias("month"),
        "mrr",
        exact_ratio(cents(F.col("mrr") - previous) * 100, cents(previous), 1).alias("mrr_growth_pct"),
        "active_contractors",
        "order_count",
        exact_ratio(cents(F.col("mrr")), F.col("order_count") * 100, 2, "decimal(18,2)").alias("avg_order_value"),
    ).orderBy("month")


def _completed_by_contractor(fct: DataFrame) -> DataFrame:
    return (
        fct.where(F.col("is_completed"))
        .groupBy("contractor_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("order_total_amount").alias("spend"),
            F.min("order_total_amount").alias("low"),
            F.max("order_total_amount").alias("high"),
        )
    )


def regional_aov(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Completed order value statistics per region, highest average first.

    Orders are reduced to one row per contractor before meeting the dimension;
    orders of contractors not in the dimension drop out.
    """
    per_contractor = _completed_by_contractor(fct).join(dim.select("contractor_id", "region"), "contractor_id")
    regional = per_contractor.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("contractor_count"),
        F.sum("n").cast("bigint").alias("total_orders"),
        F.sum("spend").cast("decimal(18,2)").alias("total_spend"),
        F.min("low").cast("decimal(18,2)").alias("min_order_value"),
        F.max("high").cast("decimal(18,2)").alias("max_order_value"),
    )
    return regional.select(
        "region", "contractor_count", "total_orders", "total_spend",
        exact_ratio(cents(F.col("total_spend")), F.col("total_orders") * 100, 2, "decimal(18,2)").alias("avg_order_value"),
        "min_order_value", "max_order_value",
    ).orderBy(F.col("avg_order_value").desc(), F.col("region").asc_nulls_last())


def retention_flags(fct: DataFrame, dim: DataFrame, windows: tuple[int, ...] = RETENTION_WINDOWS) -> DataFrame:
    """First-order cohort month and repeat-order flags per contractor.

    A flag for N days is 1 when another completed order falls 1 to N days
    after the first. That holds exactly when the earliest order date after the
    first day lies within N days, so the work is: distinct order days per
    contractor (bounded by the calendar, not by order volume), the first day,
    and the next day after it.
    """
    days = _completed_dated(fct).groupBy("contractor_id", "created_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("created_date").over(Window.partitionBy("contractor_id"))
    spans = (
        days.withColumn("first_day", first)
        .groupBy("contractor_id")
        .agg(
            F.min("first_day").alias("first_day"),
            F.min(F.when(F.col("created_date") > F.col("first_day"), F.col("created_date"))).alias("next_day"),
        )
    )
    gap = F.datediff("next_day", "first_day")
    return spans.join(dim.select("contractor_id", "plan_type"), "contractor_id").select(
        "contractor_id",
        F.trunc("first_day", "month").alias("cohort_month"),
        "plan_type",
        *[F.coalesce((gap <= n).cast("int"), F.lit(0)).alias(f"retained_{n}d") for n in windows],
    )


def _retention_rates(flags: DataFrame, keys: list[str], windows: tuple[int, ...]) -> DataFrame:
    grouped = flags.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        *[F.sum(f"retained_{n}d").alias(f"kept_{n}") for n in windows],
    )
    return grouped.select(
        *keys,
        "cohort_size",
        *[exact_ratio(F.col(f"kept_{n}") * 100, F.col("cohort_size"), 1).alias(f"retention_{n}d_pct") for n in windows],
    )


def retention_by_plan(flags: DataFrame, windows: tuple[int, ...] = RETENTION_WINDOWS) -> DataFrame:
    """Cohort size and repeat-order retention per plan, all cohort months pooled."""
    return _retention_rates(flags, ["plan_type"], windows).orderBy(F.col("plan_type").asc_nulls_last())


def retention_by_cohort_month(flags: DataFrame, windows: tuple[int, ...] = RETENTION_WINDOWS) -> DataFrame:
    """Repeat-order retention per first-order cohort month and plan."""
    return _retention_rates(flags, ["cohort_month", "plan_type"], windows).orderBy(
        "cohort_month", F.col("plan_type").asc_nulls_last()
    )


def monthly_activity(fct: DataFrame) -> DataFrame:
    """Completed orders per contractor and calendar month."""
    return (
        _completed_dated(fct)
        .groupBy("contractor_id", F.trunc("created_date", "month").alias("activity_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders_in_month"))
    )


def lapsed_contractors(fct: DataFrame, dim: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Contractors with a completed order last calendar month but none in the last ``days`` days.

    One aggregate per contractor answers both questions; recent means dated
    after ``as_of - days`` and on or before ``as_of``.
    """
    last_month_start = month_start(as_of, 1)
    last_month_end = month_start(as_of) - dt.timedelta(days=1)
    recent_from = as_of - dt.timedelta(days=days)
    date = F.col("created_date")
    activity = (
        _completed_dated(fct)
        .where(date >= F.lit(min(last_month_start, recent_from)))
        .groupBy("contractor_id")
        .agg(
            F.bool_or(date.between(F.lit(last_month_start), F.lit(last_month_end))).alias("last_month"),
            F.bool_or((date > F.lit(recent_from)) & (date <= F.lit(as_of))).alias("recent"),
        )
        .where(F.col("last_month") & ~F.col("recent"))
    )
    return (
        activity.join(dim, "contractor_id")
        .select(
            "contractor_id", "contractor_name", "region", "plan_type", "last_order_date",
            "days_since_last_order", "activity_status", F.lit("lapsed_last_30d").alias("flag"),
        )
        .orderBy(F.col("days_since_last_order").desc_nulls_last(), "contractor_id")
    )


def recent_orders(raw_orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest raw order rows by their ``created_at`` text.

    Text compares by code point, so a value such as ``yesterday`` sorts above
    any date; null ``created_at`` sorts last. Ties fall to ``order_id`` and then
    the remaining columns. Plans as a per-partition top-n, so only ``n`` rows
    per partition move.
    """
    rest = [c for c in raw_orders.columns if c not in ("created_at", "order_id")]
    return raw_orders.orderBy(
        F.col("created_at").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ).limit(n)


def contractor_spend_summary(raw_orders: DataFrame) -> DataFrame:
    """Completed order count and spend per contractor from the uncleaned order feed.

    Status must be exactly ``completed``; ids group as stored (null is a group).
    Totals that are not decimal numbers are skipped.
    """
    return (
        raw_orders.where(F.col("status") == "completed")
        .groupBy("contractor_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
            F.sum(money("total_amount")).cast("decimal(18,2)").alias("total_spend"),
        )
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("contractor_id").asc_nulls_last())
    )


def active_contractors_approx(fct: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct active contractors per month, with exact order counts.

    Uses mergeable HyperLogLog sketches (``2**lg_config_k`` buckets, about 0.8%
    standard error at the default), so the work stays a partial-then-final
    aggregate however many orders a month holds. Small counts are exact.
    """
    return (
        _completed_dated(fct)
        .groupBy(F.trunc("created_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("contractor_id", lg_config_k)).cast("bigint").alias("active_contractors_est"),
        )
        .orderBy("month")
    )


def order_value_percentiles_by_region(
    fct: DataFrame, dim: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of completed order value per region.

    ``percentile_approx`` keeps a mergeable summary per group, so a region of
    any size aggregates partially on every executor. Its rank error is at most
    ``order_count / accuracy``.
    """
    orders = fct.where(F.col("is_completed")).select("contractor_id", "order_total_amount")
    joined = orders.join(dim.select("contractor_id", "region"), "contractor_id")
    summary = joined.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.percentile_approx("order_total_amount", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return summary.select(
        "region", "order_count", *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(names)]
    ).orderBy(F.col("region").asc_nulls_last())


def product_spend_concentration(stg_items: DataFrame, fct: DataFrame, top_n: int = 10) -> DataFrame:
    """Share of completed line spend held by the top products each month.

    Lines (newest version of each item) of completed, dated fact orders are
    summed per month and product with map-side partial aggregation, so a
    product on a tenth of all lines is still one row per month. Products are
    then ranked within their month; that window holds one row per product
    sold that month, which the catalogue bounds. Ties in spend rank by
    product id.
    """
    lines = newest_version(
        stg_items.select("item_id", "order_id", "quantity", "line_amount", "product_id", "_loaded_at"), "item_id"
    )
    orders = fct.where(F.col("is_completed") & F.col("created_date").isNotNull()).select(
        "order_id", F.col("created_month").alias("month")
    )
    by_product = (
        lines.join(orders, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("line_amount").alias("spend"))
    )
    ranked = by_product.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("product_id").asc_nulls_last())),
    )
    monthly = ranked.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.sum("spend").cast("decimal(18,2)").alias("line_spend"),
        F.sum(F.when(F.col("rank") <= top_n, F.col("spend"))).cast("decimal(18,2)").alias("top_spend"),
        F.max_by("product_id", F.when(F.col("rank") == 1, F.lit(1))).alias("top_product"),
        F.max(F.when(F.col("rank") == 1, F.col("spend"))).cast("decimal(18,2)").alias("top_product_spend"),
    )
    return monthly.select(
        "month", "products", "line_spend", "top_spend",
        exact_ratio(cents(F.col("top_spend")) * 100, cents(F.col("line_spend")), 1).alias("top_share_pct"),
        "top_product",
        exact_ratio(cents(F.col("top_product_spend")) * 100, cents(F.col("line_spend")), 1).alias("top_product_share_pct"),
    ).orderBy("month")


def metrics_report(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """The revenue, region, retention and lapse reports as one table of figures.

    One row per report row and numeric column: the report, the row's month,
    region, plan or contractor, the column's name and its value.
    """
    reports = {
        "mrr_trend": ("month", mrr_trend(fct)),
        "regional_aov": ("region", regional_aov(fct, dim)),
        "retention_by_plan": ("plan_type", retention_by_plan(retention_flags(fct, dim))),
        "lapsed_contractors": ("contractor_id", lapsed_contractors(fct, dim)),
    }
    figures = []
    for name, (item, report) in reports.items():
        numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType)]
        cells = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("decimal(18,2)").alias("value")) for n in numbers]
        figures.append(report.select(F.lit(name).alias("report"), F.col(item).alias("item"), F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, figures)
