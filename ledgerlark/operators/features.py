"""Point-in-time churn features, labels and the training set.

The feature table has one row per contractor and snapshot date ``s`` and may
only use orders dated on or before ``s``.

Plan for scale. Orders are first reduced to one row per contractor and order
day (a map-side combined aggregate), so the work below grows with the number
of active days, which the calendar bounds, not with order volume: a national
account with millions of orders still has at most one row per day. Each day
row is then exploded to the snapshot dates that can see it (a literal, bounded
list of dates), and one keyed aggregate per (contractor, snapshot) yields
every recency, frequency, spend, trend and regularity feature at once. There
is no range join and no pairing of orders within a contractor.

Gap statistics use exact sums. Consecutive gaps of a date-sorted order list
sum to ``last - first``; the sum of squared gaps is the sum, over the distinct
completed days, of the squared distance to the previous completed day (a lag
over the bounded day rows). The sample variance then follows from integer
sums without a per-snapshot sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.numbers import cents, exact_ratio

# Default snapshot dates: the month ends from 2023-03-31 to 2024-03-31.
DEFAULT_SNAPSHOTS = [
    dt.date(2023, 3, 31), dt.date(2023, 4, 30), dt.date(2023, 5, 31), dt.date(2023, 6, 30),
    dt.date(2023, 7, 31), dt.date(2023, 8, 31), dt.date(2023, 9, 30), dt.date(2023, 10, 31),
    dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29),
    dt.date(2024, 3, 31),
]
DEFAULT_OBSERVED_THROUGH = dt.date(2024, 6, 30)
LABEL_HORIZON_DAYS = 90
# Days since the last order reported for a contractor without any visible order.
NO_ORDER_RECENCY = 999

PROFILE_COLUMNS = ["plan_type", "plan_tier", "region", "days_on_platform", "months_on_platform"]
RFM_COLUMNS = [
    "days_since_last_order", "orders_l30d", "orders_l60d", "orders_l90d", "orders_lifetime",
    "spend_l30d", "spend_l90d", "spend_lifetime", "avg_order_value_lifetime",
    "cancelled_orders_lifetime", "cancellation_rate_pct",
]
TREND_COLUMNS = ["order_count_mom_delta", "spend_mom_delta"]
REGULARITY_COLUMNS = ["avg_days_between_orders", "stddev_days_between_orders"]
SHARE_COLUMNS = ["orders_l30d_share", "spend_l90d_share"]
FEATURE_COLUMNS = PROFILE_COLUMNS + RFM_COLUMNS + TREND_COLUMNS + REGULARITY_COLUMNS + SHARE_COLUMNS
KEY_COLUMNS = ["record_id", "event_time"]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month-end dates from ``first``'s month through ``last``'s month."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def weekly_dates(first: dt.date, last: dt.date, weekday: int = 4) -> list[dt.date]:
    """Every date with the given weekday (Monday 0, Friday 4) from ``first`` through ``last``."""
    day = first + dt.timedelta(days=(weekday - first.weekday()) % 7)
    out = []
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


def _distinct_dates(dates: Iterable[dt.date]) -> list[dt.date]:
    return sorted(set(dates))


def _date_array(dates: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in _distinct_dates(dates)])


# --------------------------------------------------------------------- spine


def snapshot_spine(dim: DataFrame, dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS) -> DataFrame:
    """One row per dimension contractor and distinct snapshot date.

    The dates are a literal array exploded per contractor: no join at all.
    """
    return dim.select(
        F.col("contractor_id").alias("record_id"), F.explode(_date_array(dates)).alias("event_time")
    )


def _profile_spine(dim: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    days = F.datediff(F.col("event_time"), F.col("contractor_created_date")).cast("int")
    return dim.select(
        F.col("contractor_id").alias("record_id"),
        F.explode(_date_array(dates)).alias("event_time"),
        "plan_type", "plan_tier", "region", "contractor_created_date",
    ).select(
        "record_id", "event_time", "plan_type", "plan_tier", "region",
        days.alias("days_on_platform"),
        F.floor(days / F.lit(30)).cast("int").alias("months_on_platform"),
    )


# ----------------------------------------------------------------- day table


def order_days(fct: DataFrame) -> DataFrame:
    """One row per contractor and order day with counts, completed spend and
    the squared gap to the contractor's previous completed day."""
    completed = F.col("is_completed")
    days = (
        fct.where(F.col("created_date").isNotNull())
        .groupBy("contractor_id", "created_date")
        .agg(
            F.count(F.lit(1)).alias("n_all"),
            F.count(F.when(completed, 1)).alias("n_done"),
            F.sum(F.when(completed, F.col("order_total_amount"))).alias("spend_done"),
            F.count(F.when(F.col("is_cancelled"), 1)).alias("n_cancel"),
        )
    )
    return with_gaps(days)


def with_gaps(days: DataFrame) -> DataFrame:
    """Day totals with ``gap_sq``, the squared days since the contractor's previous completed day.

    The window runs over distinct order days of one contractor, so its size is
    bounded by the calendar whatever the order volume.
    """
    earlier = Window.partitionBy("contractor_id").orderBy("created_date").rowsBetween(Window.unboundedPreceding, -1)
    previous_done = F.max(F.when(F.col("n_done") > 0, F.col("created_date"))).over(earlier)
    gap = F.datediff(F.col("created_date"), previous_done).cast("bigint")
    return days.withColumn("gap_sq", F.when(F.col("n_done") > 0, gap * gap))


def _visible_stats(fct: DataFrame, dates: Sequence[dt.date], days: DataFrame | None = None) -> DataFrame:
    """Per (contractor, snapshot) sums over the order days visible at the snapshot."""
    days = order_days(fct) if days is None else days
    exploded = days.select(
        "*",
        F.explode(F.filter(_date_array(dates), lambda s: s >= F.col("created_date"))).alias("event_time"),
    )
    d = F.col("created_date")
    s = F.col("event_time")
    done = F.col("n_done")
    spend = F.col("spend_done")

    def since(n: int) -> Column:
        return d >= F.date_sub(s, n)

    def between(lo: int, hi: int) -> Column:
        return (d >= F.date_sub(s, hi)) & (d <= F.date_sub(s, lo))

    return exploded.groupBy(F.col("contractor_id").alias("record_id"), "event_time").agg(
        F.max(d).alias("last_any"),
        F.sum("n_all").alias("n_all"),
        F.sum("n_cancel").alias("n_cancel"),
        F.sum(done).alias("n_done"),
        F.sum(F.when(since(30), done)).alias("n_l30"),
        F.sum(F.when(since(60), done)).alias("n_l60"),
        F.sum(F.when(since(90), done)).alias("n_l90"),
        F.sum(F.when(between(31, 60), done)).alias("n_prev30"),
        F.sum(spend).alias("spend_all"),
        F.sum(F.when(since(30), spend)).alias("spend_l30"),
        F.sum(F.when(since(90), spend)).alias("spend_l90"),
        F.sum(F.when(between(31, 60), spend)).alias("spend_prev30"),
        F.min(F.when(done > 0, d)).alias("first_done"),
        F.max(F.when(done > 0, d)).alias("last_done"),
        F.sum(F.when(done > 0, F.col("gap_sq"))).alias("gap_sq_sum"),
    )


def _feature_columns(wanted: Sequence[str]) -> list[Column]:
    """Feature expressions over a spine left-joined to ``_visible_stats``."""
    zero = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast("decimal(18,2)")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), zero).cast("bigint")

    def money(c: str) -> Column:
        return F.coalesce(F.col(c), zero_money).cast("decimal(18,2)")

    n = count("n_done")
    gaps = n - 1
    span = F.datediff(F.col("last_done"), F.col("first_done")).cast("bigint")
    sq = F.coalesce(F.col("gap_sq_sum"), zero)
    # Sample variance of the gaps from exact integer sums: (m*sum(g^2) - (sum g)^2) / (m*(m-1)).
    variance = (gaps * sq - span * span).cast("double") / (gaps * (gaps - 1)).cast("double")
    exprs = {
        "days_since_last_order": F.coalesce(
            F.datediff(F.col("event_time"), F.col("last_any")), F.lit(NO_ORDER_RECENCY)
        ).cast("int"),
        "orders_l30d": count("n_l30"),
        "orders_l60d": count("n_l60"),
        "orders_l90d": count("n_l90"),
        "orders_lifetime": n,
        "spend_l30d": money("spend_l30"),
        "spend_l90d": money("spend_l90"),
        "spend_lifetime": money("spend_all"),
        "avg_order_value_lifetime": F.when(n > 0, money("spend_all").cast("double") / n.cast("double")),
        "cancelled_orders_lifetime": count("n_cancel"),
        "cancellation_rate_pct": F.coalesce(exact_ratio(count("n_cancel") * 100, count("n_all"), 2), F.lit(0.0)),
        "order_count_mom_delta": (count("n_l30") - count("n_prev30")).cast("bigint"),
        "spend_mom_delta": (money("spend_l30") - money("spend_prev30")).cast("decimal(18,2)"),
        "avg_days_between_orders": F.when(n >= 2, span.cast("double") / gaps.cast("double")),
        "stddev_days_between_orders": F.when(n >= 3, F.sqrt(F.greatest(variance, F.lit(0.0)))),
        "orders_l30d_share": exact_ratio(count("n_l30"), n, 4),
        "spend_l90d_share": exact_ratio(cents(money("spend_l90")), cents(money("spend_all")), 4),
    }
    return [exprs[c].alias(c) if c in exprs else F.col(c) for c in wanted]


def _features(
    dim: DataFrame,
    fct: DataFrame,
    dates: Sequence[dt.date],
    columns: Sequence[str],
    days: DataFrame | None = None,
) -> DataFrame:
    spine = _profile_spine(dim, dates)
    needs_orders = any(c not in PROFILE_COLUMNS for c in columns)
    if needs_orders:
        stats = _visible_stats(fct, dates, days)
        if len(_distinct_dates(dates)) == 1:
            # The contractor alone is the key, so rows already dealt out by contractor stay where they are.
            spine = spine.join(stats.drop("event_time"), "record_id", "left")
        else:
            spine = spine.join(stats, KEY_COLUMNS, "left")
    return spine.select(*KEY_COLUMNS, *_feature_columns(columns))


def profile_features(dim: DataFrame, dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS) -> DataFrame:
    """Plan, tier, region and tenure per contractor and snapshot, tenure measured at the snapshot."""
    return _profile_spine(dim, dates).select(*KEY_COLUMNS, *PROFILE_COLUMNS)


def rfm_features(dim: DataFrame, fct: DataFrame, dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS) -> DataFrame:
    """Recency, frequency and monetary features per contractor and snapshot."""
    return _features(dim, fct, dates, RFM_COLUMNS)


def trend_features(dim: DataFrame, fct: DataFrame, dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS) -> DataFrame:
    """Completed orders and spend in ``[s-30, s]`` minus those in ``[s-60, s-31]``."""
    return _features(dim, fct, dates, TREND_COLUMNS)


def regularity_features(dim: DataFrame, fct: DataFrame, dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS) -> DataFrame:
    """Mean and sample deviation of gaps between completed orders per contractor and snapshot."""
    return _features(dim, fct, dates, REGULARITY_COLUMNS)


def churn_features(
    dim: DataFrame,
    fct: DataFrame,
    dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS,
    days: DataFrame | None = None,
) -> DataFrame:
    """The 24-column point-in-time churn feature table.

    ``days`` may pass a precomputed :func:`order_days` table, so that jobs
    computing many snapshot dates one at a time reduce the fact only once.
    """
    return _features(dim, fct, dates, FEATURE_COLUMNS, days)


# -------------------------------------------------------------------- labels


def churn_labels(
    dim: DataFrame,
    fct: DataFrame,
    dates: Sequence[dt.date] = DEFAULT_SNAPSHOTS,
    horizon: int = LABEL_HORIZON_DAYS,
    observed_through: dt.date = DEFAULT_OBSERVED_THROUGH,
) -> DataFrame:
    """1 when a contractor has no completed order in ``(s, s + horizon]``, else 0;
    null when that window runs past ``observed_through``.

    Completed order days are exploded to the snapshots whose label window
    holds them, then counted per (contractor, snapshot).
    """
    days = (
        fct.where(F.col("is_completed") & F.col("created_date").isNotNull())
        .groupBy("contractor_id", "created_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    d = F.col("created_date")
    hits = (
        days.select(
            F.col("contractor_id").alias("record_id"),
            F.explode(F.filter(_date_array(dates), lambda s: (s < d) & (d <= F.date_add(s, horizon)))).alias("event_time"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    window_end = F.date_add(F.col("event_time"), horizon)
    return snapshot_spine(dim, dates).join(hits, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        F.when(window_end <= F.lit(observed_through), F.when(F.col("hits") > 0, 0).otherwise(1)).cast("int").alias("churned"),
    )


def churn_training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows with a known churn label, the label last."""
    known = labels.where(F.col("churned").isNotNull()).select(*KEY_COLUMNS, "churned")
    return features.join(known, KEY_COLUMNS).select(*features.columns, "churned")


# ------------------------------------------------------------ as-of join


def point_in_time_join(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Attach to each label the latest feature row with ``event_time <= label_date``.

    Labels and feature rows are stacked and ordered per ``record_id`` by time,
    features before labels on equal dates; each label takes the last feature
    row seen so far as one struct, so a null feature is never filled from an
    older row. Per contractor the window holds its snapshots and labels only.
    """
    feature_cols = [c for c in features.columns if c not in KEY_COLUMNS]
    packed = F.struct(F.col("event_time").alias("feature_time"), *[F.col(c) for c in feature_cols])
    feature_rows = features.select(
        "record_id",
        F.col("event_time").alias("at"),
        F.lit(0).alias("side"),
        F.lit(None).cast("date").alias("label_date"),
        F.lit(None).cast("int").alias("churned"),
        packed.alias("features"),
    )
    label_rows = labels.select(
        "record_id",
        F.col("label_date").alias("at"),
        F.lit(1).alias("side"),
        "label_date",
        F.col("churned").cast("int").alias("churned"),
        F.lit(None).cast(packed_type(features, feature_cols)).alias("features"),
    )
    ordered = Window.partitionBy("record_id").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    joined = feature_rows.unionByName(label_rows).select(
        "record_id", "label_date", "churned", "side",
        F.last("features", ignorenulls=True).over(ordered).alias("features"),
    )
    return joined.where(F.col("side") == 1).select(
        "record_id", "label_date", "churned", "features.feature_time", *[f"features.{c}" for c in feature_cols]
    )


def packed_type(features: DataFrame, feature_cols: Sequence[str]) -> str:
    """DDL of the struct that carries one whole feature row."""
    fields = ["feature_time: date"] + [f"`{c}`: {features.schema[c].dataType.simpleString()}" for c in feature_cols]
    return f"struct<{', '.join(fields)}>"


# --------------------------------------------------------------- conforming


# Feature columns by their declared store kind.
STRING_FEATURES = ["record_id", "plan_type", "region"]
INTEGRAL_FEATURES = [
    "plan_tier", "days_on_platform", "months_on_platform", "days_since_last_order", "orders_l30d",
    "orders_l60d", "orders_l90d", "orders_lifetime", "cancelled_orders_lifetime", "order_count_mom_delta",
]
FRACTIONAL_FEATURES = [
    "spend_l30d", "spend_l90d", "spend_lifetime", "avg_order_value_lifetime", "cancellation_rate_pct",
    "spend_mom_delta", "avg_days_between_orders", "stddev_days_between_orders", "orders_l30d_share", "spend_l90d_share",
]


def conform_features(features: DataFrame) -> DataFrame:
    """Cast feature columns to the store's kinds: strings, 64-bit integers and doubles.

    ``event_time`` becomes an ISO date string. Nulls stay null.
    """
    cols = []
    for c in features.columns:
        if c == "event_time":
            cols.append(F.date_format(F.col(c), "yyyy-MM-dd").alias(c))
        elif c in INTEGRAL_FEATURES:
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c in FRACTIONAL_FEATURES:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return features.select(cols)
