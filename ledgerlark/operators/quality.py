"""Data-quality checks, warnings, freshness grading and the quality report.

A check returns the offending rows; an empty result means pass. Blocking
checks (errors) stop publishing, warnings are reported only.

For scale, checks over one table are fused: the ten blocking fact checks run
as one projection that emits an array of failed test names per row, exploded
once, instead of ten scans; the declared column tests of a table run as one
aggregate of conditional counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_CHECK_TIME = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_FRESHNESS_TIME = dt.datetime(2024, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

# Accepted values of the enumerated columns.
ORDER_STATUSES = ["completed", "cancelled", "pending"]
REGIONS = ["northeast", "southeast", "midwest", "west", "southwest"]
PLAN_TYPES = ["starter", "professional", "enterprise"]
ACTIVITY_STATUSES = ["never_ordered", "active", "at_risk", "churned"]


class DataQualityError(RuntimeError):
    """Raised when a blocking check fails and the run must stop."""


# --------------------------------------------------------------- single checks


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null key values found on more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is not null and not exactly one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` equals no parent ``field`` value."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


def check_negative_total(fct: DataFrame) -> DataFrame:
    """Fact orders with a negative header total."""
    return fct.where(F.col("order_total_amount") < 0)


def check_completed_without_items(fct: DataFrame) -> DataFrame:
    """Completed fact orders without any line."""
    return fct.where(F.col("is_completed") & (F.col("line_item_count") == 0))


def check_future_dated(fct: DataFrame, now: dt.datetime = DEFAULT_CHECK_TIME) -> DataFrame:
    """Fact orders created strictly after ``now``."""
    return fct.where(F.col("created_at") > F.lit(now).cast("timestamp"))


def check_negative_counts(fct: DataFrame) -> DataFrame:
    """Fact orders with a negative line count or unit total."""
    return fct.where((F.col("line_item_count") < 0) | (F.col("total_units") < 0))


# -------------------------------------------------------------- fused suites


def fct_order_errors(fct: DataFrame, dim: DataFrame, now: dt.datetime = DEFAULT_CHECK_TIME) -> DataFrame:
    """The ten blocking fact checks as one ``(failing_key, test_name)`` table.

    All checks run in one projection over the fact joined once to the
    dimension's keys. Rows are numbered per order id, and the second one reports
    a duplicate: this takes a sort, which can spill, and no table of all ids in
    memory. A null contractor id fails both the null check and the dimension check.
    """
    keys = dim.select(F.col("contractor_id").alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    copy = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    flagged = fct.withColumn("_copy", copy).join(keys, F.col("contractor_id") == F.col("_dim_key"), "left")
    status = F.col("status")
    row_checks: list[tuple[str, Column]] = [
        ("duplicate_order_id", F.col("_copy") == 2),
        ("null_order_id", F.col("order_id").isNull()),
        ("null_contractor_id", F.col("contractor_id").isNull()),
        ("missing_contractor_in_dim", F.col("_dim_key").isNull()),
        ("null_created_at", F.col("created_at").isNull()),
        ("invalid_status", status.isNotNull() & ~status.isin(ORDER_STATUSES)),
        ("negative_order_total", F.col("order_total_amount") < 0),
        ("completed_order_no_line_items", F.col("is_completed") & (F.col("line_item_count") == 0)),
        ("future_dated_order", F.col("created_at") > F.lit(now).cast("timestamp")),
        ("negative_counts", (F.col("line_item_count") < 0) | (F.col("total_units") < 0)),
    ]
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_checks]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(F.col("order_id").alias("failing_key"), F.explode(failed).alias("test_name"))


def warn_amount_discrepancy(fct: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Completed orders whose header total differs from their lines by more than ``tolerance``."""
    return fct.where(
        F.col("is_completed") & (F.abs(F.col("amount_variance")) > F.lit(tolerance).cast("decimal(18,2)"))
    ).select(
        F.col("order_id").alias("failing_key"),
        F.lit("amount_discrepancy").alias("test_name"),
        "order_total_amount",
        "calculated_total_amount",
        "amount_variance",
    )


def _active_orders(fct: DataFrame, as_of: dt.date | None) -> DataFrame:
    orders = fct.where(F.col("created_date").isNotNull() & ~F.coalesce(F.col("is_cancelled"), F.lit(False)))
    return orders if as_of is None else orders.where(F.col("created_date") <= F.lit(as_of))


def warn_volume_spike(
    fct: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF, factor: int = 3, lookback: int = 3
) -> DataFrame:
    """Monthly order count above ``factor`` times the mean of the previous
    ``lookback`` months that had orders, with at least two earlier orders.

    Counts are per contractor and month, so the window runs over at most one
    row per calendar month of a contractor, however many orders it holds. The
    comparison is done on whole numbers: ``count * k > factor * sum``.
    """
    monthly = (
        _active_orders(fct, as_of)
        .groupBy("contractor_id", F.trunc("created_date", "month").alias("period"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"))
    )
    by_period = Window.partitionBy("contractor_id").orderBy("period")
    previous = by_period.rowsBetween(-lookback, -1)
    scored = monthly.select(
        "contractor_id", "period", "order_count",
        F.sum("order_count").over(previous).alias("recent_sum"),
        F.count("order_count").over(previous).alias("recent_n"),
        F.sum("order_count").over(by_period.rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
    )
    spikes = scored.where(
        (F.col("prior") >= 2) & (F.col("order_count") * F.col("recent_n") > F.col("recent_sum") * factor)
    )
    if as_of is not None:
        spikes = spikes.where(F.col("period") == F.lit(dt.date(as_of.year, as_of.month, 1)))
    return spikes.select(
        "contractor_id", "period", "order_count",
        (F.col("recent_sum") / F.col("recent_n")).cast("double").alias("baseline"),
        F.lit("volume_spike").alias("test_name"),
    )


def warn_calendar_spike(
    fct: DataFrame,
    as_of: dt.date | None = DEFAULT_AS_OF,
    factor: int = 3,
    lookback: int = 12,
    min_baseline: int = 2,
) -> DataFrame:
    """Weekly order count above ``factor`` times the trailing ``lookback``-week
    mean, when that mean is at least ``min_baseline``.

    Weeks are ISO weeks keyed by their Monday; weeks without orders count as
    zero because the window is a range over a week index, and the mean always
    divides by ``lookback``.
    """
    weekly = (
        _active_orders(fct, as_of)
        .groupBy("contractor_id", F.date_trunc("week", F.col("created_date")).cast("date").alias("period"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"))
        .withColumn("week_index", F.floor(F.datediff("period", F.lit(dt.date(1970, 1, 5))) / 7).cast("bigint"))
    )
    trailing = Window.partitionBy("contractor_id").orderBy("week_index").rangeBetween(-lookback, -1)
    scored = weekly.withColumn("trailing_sum", F.coalesce(F.sum("order_count").over(trailing), F.lit(0)))
    spikes = scored.where(
        (F.col("trailing_sum") >= min_baseline * lookback)
        & (F.col("order_count") * lookback > F.col("trailing_sum") * factor)
    )
    if as_of is not None:
        monday = as_of - dt.timedelta(days=as_of.weekday())
        spikes = spikes.where(F.col("period") == F.lit(monday))
    return spikes.select(
        "contractor_id", "period", "order_count",
        (F.col("trailing_sum") / F.lit(lookback)).cast("double").alias("baseline"),
        F.lit("volume_spike").alias("test_name"),
    )


# ----------------------------------------------------------------- freshness


def source_freshness(
    feeds: dict[str, DataFrame],
    now: dt.datetime = DEFAULT_FRESHNESS_TIME,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Age of each feed's newest load, graded pass, warn (over ``warn_hours``)
    or error (over ``error_hours``); an empty feed is an error."""
    now_col = F.lit(now).cast("timestamp")
    graded = None
    for name, df in feeds.items():
        newest = df.agg(F.max("_loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("feed"),
            "max_loaded_at",
            ((F.unix_micros(now_col) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3_600_000_000.0)).alias("age_hours"),
        )
        graded = newest if graded is None else graded.unionByName(newest)
    age = F.col("age_hours")
    return graded.select(
        "feed",
        "max_loaded_at",
        age.cast("double").alias("age_hours"),
        F.when(age.isNull() | (age > error_hours), "error").when(age > warn_hours, "warn").otherwise("pass").alias("status"),
    )


def raise_on_stale(freshness: DataFrame) -> DataFrame:
    """Fail the run when any feed is graded error; warnings pass through."""
    stale = [row["feed"] for row in freshness.where(F.col("status") == "error").select("feed").collect()]
    if stale:
        raise DataQualityError(f"stale feeds: {', '.join(stale)}")
    return freshness


# -------------------------------------------------------------- quality report


def _declared_tests() -> list[tuple[str, str, str, object]]:
    """(model, column, test, argument) of the declared column tests."""
    tests: list[tuple[str, str, str, object]] = []
    for model, key in [
        ("stg_orders", "order_id"),
        ("stg_contractors", "contractor_id"),
        ("stg_order_items", "item_id"),
        ("fct_orders", "order_id"),
        ("dim_contractors", "contractor_id"),
        ("mart_contractor_metrics", "contractor_id"),
    ]:
        tests.append((model, key, "unique", None))
        tests.append((model, key, "not_null", None))
    for model, cols in [
        ("stg_orders", ["contractor_id", "created_at", "total_amount"]),
        ("stg_contractors", ["contractor_name", "created_date"]),
        ("stg_order_items", ["order_id", "product_id"]),
        ("fct_orders", ["contractor_id", "created_at", "status", "order_total_amount"]),
    ]:
        tests.extend((model, c, "not_null", None) for c in cols)
    tests += [
        ("stg_orders", "status", "accepted_values", ORDER_STATUSES),
        ("fct_orders", "status", "accepted_values", ORDER_STATUSES),
        ("stg_contractors", "region", "accepted_values", REGIONS),
        ("stg_contractors", "plan_type", "accepted_values", PLAN_TYPES),
        ("dim_contractors", "region", "accepted_values", REGIONS),
        ("dim_contractors", "plan_type", "accepted_values", PLAN_TYPES),
        ("dim_contractors", "activity_status", "accepted_values", ACTIVITY_STATUSES),
        ("stg_order_items", "order_id", "relationships", ("stg_orders", "order_id")),
        ("fct_orders", "contractor_id", "relationships", ("dim_contractors", "contractor_id")),
    ]
    return tests


def _report_row(model: str, column: str, test: str, severity: str, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test_name"),
        F.lit(severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
    )


def quality_report(
    models: dict[str, DataFrame],
    suites: Iterable[tuple[str, str, DataFrame]] = (),
) -> DataFrame:
    """Failures and status of the declared column tests and the SQL suites.

    ``models`` maps model names to tables; ``suites`` holds
    ``(test_name, severity, failing_rows)`` triples reported under model
    ``fct_orders``. Each model's not-null and accepted-values tests run as one
    aggregate; unique and relationship tests as one keyed aggregate or
    anti-join each.
    """
    by_model: dict[str, list[Column]] = {}
    keyed: list[DataFrame] = []
    for model, column, test, arg in _declared_tests():
        df = models[model]
        if test == "not_null":
            by_model.setdefault(model, []).append(
                _report_row(model, column, test, "error", F.count_if(F.col(column).isNull()))
            )
        elif test == "accepted_values":
            bad = F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(arg)), F.col(column))
            by_model.setdefault(model, []).append(_report_row(model, column, test, "error", F.count_distinct(bad)))
        elif test == "unique":
            keyed.append(check_unique(df, column).agg(_report_row(model, column, test, "error", F.count(F.lit(1))).alias("r")))
        else:
            parent_model, parent_col = arg
            orphans = check_relationship(df, column, models[parent_model], parent_col)
            keyed.append(orphans.agg(_report_row(model, column, test, "error", F.count(F.lit(1))).alias("r")))
    parts = [models[m].agg(F.array(*rows).alias("rows")).select(F.explode("rows").alias("r")) for m, rows in by_model.items()]
    for test_name, severity, rows in suites:
        parts.append(rows.agg(_report_row("fct_orders", "", test_name, severity, F.count(F.lit(1))).alias("r")))
    report = parts[0]
    for part in parts[1:] + keyed:
        report = report.unionByName(part)
    failures = F.col("r.failures")
    return report.select(
        "r.model", "r.column_name", "r.test_name", "r.severity", "r.failures",
        F.when(failures == 0, "pass").when(F.col("r.severity") == "error", "fail").otherwise("warn").alias("status"),
    )


def raise_on_blocking_failures(report: DataFrame) -> DataFrame:
    """Fail the run when any error-severity test failed; warnings never block."""
    failed = report.where((F.col("severity") == "error") & (F.col("failures") > 0)).select("model", "column_name", "test_name").collect()
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name'] or '*'}:{r['test_name']}" for r in failed)
        raise DataQualityError(f"blocking tests failed: {names}")
    return report


def spend_agreement_audit(dim: DataFrame, mart: DataFrame, report: DataFrame) -> DataFrame:
    """Completed spend per region from the dimension, the mart and the regional report.

    The three sources are stacked and summed per region in one aggregate, which
    keeps a null region as its own row without a null-safe outer join.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    stacked = (
        dim.select("region", F.coalesce("lifetime_spend", zero).alias("spend"), F.lit("dim").alias("source"))
        .unionByName(mart.select("region", F.coalesce("total_spend", zero).alias("spend"), F.lit("mart").alias("source")))
        .unionByName(report.select("region", F.coalesce("total_spend", zero).alias("spend"), F.lit("report").alias("source")))
    )
    sums = stacked.groupBy("region").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("source") == s, F.col("spend"))), zero).cast("decimal(18,2)").alias(f"{s}_spend")
            for s in ("dim", "mart", "report")
        ]
    )
    return sums.select(
        "region", "dim_spend", "mart_spend", "report_spend",
        ((F.col("dim_spend") == F.col("mart_spend")) & (F.col("mart_spend") == F.col("report_spend"))).alias("agree"),
    ).orderBy(F.col("region").asc_nulls_last())
