"""What was known or agreed at an earlier time: plan periods, closed months and revenue movements.

Feeds re-send a record whenever it changes, so the versions of a record say
what held when. Each report here takes them from one pass over the versions;
a record's versions are few, as one drop brings at most one that counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.marts import DEFAULT_AS_OF, orders_through

MONEY = "decimal(18,2)"
# A contractor's orders are dealt out to this many tasks when they meet its plan periods.
ORDER_SHARES = 16


def versions(staged: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key`` and load time; rows tied there resolve to the greatest, as in the marts."""
    best = F.max(F.struct(*columns)).alias("best")
    return staged.groupBy(key, "_loaded_at").agg(best).select(key, "_loaded_at", "best.*")


def contractor_plan_history(stg_contractors: DataFrame) -> DataFrame:
    """Plan per contractor with the period it was valid in.

    Consecutive versions with the same plan form one period, so re-sent rows
    add nothing; no plan counts as a plan. The last period is open.
    """
    by_load = Window.partitionBy("contractor_id").orderBy("_loaded_at")
    sent = versions(stg_contractors, "contractor_id", ["contractor_name", "region", "plan_type"])
    starts = sent.select(
        "contractor_id",
        "plan_type",
        F.col("_loaded_at").alias("valid_from"),
        (F.row_number().over(by_load) == 1).alias("first"),
        F.lag("plan_type").over(by_load).eqNullSafe(F.col("plan_type")).alias("unchanged"),
    ).where("first or not unchanged")
    valid_to = F.lead("valid_from").over(Window.partitionBy("contractor_id").orderBy("valid_from"))
    return starts.select("contractor_id", "plan_type", "valid_from", valid_to.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def spend_by_plan_when_ordered(fct: DataFrame, history: DataFrame, shares: int = ORDER_SHARES) -> DataFrame:
    """Monthly completed spend by the plan a contractor had when it ordered.

    An order from before the first period takes that period's plan. A
    contractor's periods travel as one short list, a copy for each of the
    ``shares`` its orders are split into, so no task gets all orders of a large
    account. The copies grow with the contractors, so they are shuffled and never
    gathered for a broadcast.
    """
    period = F.struct("valid_from", "plan_type")
    plans = history.groupBy("contractor_id").agg(F.sort_array(F.collect_list(period)).alias("periods"))
    plans = plans.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    orders = fct.where("is_completed and created_at is not null").select(
        "contractor_id", "created_at", "created_month", "order_total_amount",
        F.pmod(F.xxhash64("order_id"), F.lit(shares)).cast("int").alias("share"),
    )
    begun = F.filter("periods", lambda p: p.valid_from <= F.col("created_at"))
    plan = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("periods", F.lit(1))).plan_type
    per_contractor = (
        orders.join(plans.hint("merge"), ["contractor_id", "share"], "left")
        .groupBy("created_month", plan.alias("plan_type"), "contractor_id")
        .agg(F.count("*").alias("orders"), F.sum("order_total_amount").alias("spend"))
    )
    return per_contractor.groupBy("created_month", "plan_type").agg(
        F.sum("orders").alias("order_count"),
        F.count("*").alias("contractor_count"),
        F.sum("spend").cast(MONEY).alias("total_spend"),
    )


def closed_month_restatement(stg_orders: DataFrame) -> DataFrame:
    """Completed revenue per month as known when the month closed and as known now.

    A month closes at 00:00 UTC on the 2nd of the next one. Each version of an
    order holds from its load to that of the next, which tells whether it was
    the known one at the close of its own month and whether it still is.
    """
    by_load = Window.partitionBy("order_id").orderBy("_loaded_at")
    sent = versions(stg_orders, "order_id", ["contractor_id", "created_at", "created_month", "status", "is_completed", "total_amount"])
    next_load = F.lead("_loaded_at").over(by_load)
    close = F.date_add(F.add_months("created_month", 1), 1).cast("timestamp")
    known = sent.select(
        "order_id", "created_month", "is_completed", "total_amount",
        ((F.col("_loaded_at") < close) & (next_load.isNull() | (next_load >= close))).alias("at_close"),
        next_load.isNull().alias("now"),
    ).where("is_completed and created_month is not null and (at_close or now)")
    # Each order has at most one version known at a month's close and one known now.
    per_order = known.groupBy("order_id", "created_month").agg(
        F.max(F.when(F.col("at_close"), F.col("total_amount"))).alias("closed"),
        F.max(F.when(F.col("now"), F.col("total_amount"))).alias("current"),
    )
    zero = F.lit(0).cast(MONEY)
    revenue = per_order.groupBy("created_month").agg(
        F.coalesce(F.sum("closed"), zero).cast(MONEY).alias("closed_revenue"),
        F.coalesce(F.sum("current"), zero).cast(MONEY).alias("current_revenue"),
        F.count_if(F.col("closed").isNull()).alias("orders_added"),
        F.count_if(F.col("current").isNull()).alias("orders_removed"),
    )
    return revenue.select(
        "created_month", "closed_revenue", "current_revenue",
        (F.col("current_revenue") - F.col("closed_revenue")).cast(MONEY).alias("restatement"),
        "orders_added", "orders_removed",
    )


def revenue_movements(fct: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each month's change in completed revenue by new, returned, growing, shrinking and lost contractors.

    Orders are summed per contractor and month first. Every such month then
    adds its revenue to its own row and, as opening or lost revenue, to the
    next one.
    """
    last = as_of.replace(day=1)
    monthly = (
        orders_through(fct, as_of)
        .where("is_completed")
        .groupBy("contractor_id", "created_month")
        .agg(F.sum("order_total_amount").cast(MONEY).alias("revenue"))
    )
    by_month = Window.partitionBy("contractor_id").orderBy("created_month")
    month, revenue, zero = F.col("created_month"), F.col("revenue"), F.lit(0).cast(MONEY)
    following = F.add_months(month, 1)
    active = monthly.where("revenue > 0").select(
        "created_month", "revenue",
        F.lag("created_month").over(by_month).alias("earlier"),
        F.when(F.lag(following).over(by_month) == month, F.lag("revenue").over(by_month)).alias("opening"),
        F.coalesce(F.lead("created_month").over(by_month) == following, F.lit(False)).alias("stays"),
    )
    change = revenue - F.col("opening")
    names = ["opening_revenue", "new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue", "closing_revenue"]

    def movement(at, **amounts):
        return F.struct(at.alias("created_month"), *[amounts.get(n, zero).cast(MONEY).alias(n) for n in names])

    own = movement(
        month,
        new_revenue=F.when(F.col("earlier").isNull(), revenue),
        returned_revenue=F.when(F.col("earlier").isNotNull() & F.col("opening").isNull(), revenue),
        expansion=F.when(change > 0, change),
        contraction=F.when(change < 0, -change),
        closing_revenue=revenue,
    )
    carried = movement(following, opening_revenue=revenue, lost_revenue=F.when(~F.col("stays"), revenue))
    # Months without any revenue get a row as well.
    calendar = monthly.agg(F.min("created_month").alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("created_month")
    )
    moves = active.select(F.inline(F.array(own, carried))).where(month <= F.lit(last))
    moves = moves.groupBy("created_month").agg(*[F.sum(n).alias(n) for n in names])
    return calendar.join(moves, "created_month", "left").select(
        "created_month", *[F.coalesce(n, zero).cast(MONEY).alias(n) for n in names]
    )
