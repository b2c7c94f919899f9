"""Report and check jobs over a tables folder.

Each function takes a session and the folder holding the raw feeds, builds the
warehouse chain lazily, and returns the report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.operators import arrivals, history, marts, metrics, quality
from ledgerlark.plans.sinks import publish_table
from ledgerlark.plans.tables import Store, StoredTable
from ledgerlark.plans.warehouse import FACT_PARTITION, Warehouse, store_fct_orders
from ledgerlark.session import new_run_folder
from ledgerlark.sources.raw import FEED_COLUMNS, RawTables


def _wh(spark: SparkSession, folder: str, as_of: dt.date = metrics.DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, folder, as_of)


# ----------------------------------------------------------------- staging views


def stg_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_orders


def stg_contractors_view(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_contractors


def stg_order_items_view(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_order_items


def order_item_totals_view(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).order_item_totals


def order_frequency_view(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).order_frequency


# ---------------------------------------------------------------------- reports


def mrr_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.mrr_trend(_wh(spark, folder).fct_orders)


def regional_aov_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return metrics.regional_aov(w.fct_orders, w.dim_contractors)


def retention_flags_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return metrics.retention_flags(w.fct_orders, w.dim_contractors)


def retention_by_plan_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.retention_by_plan(retention_flags_report(spark, folder))


def retention_by_cohort_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.retention_by_cohort_month(retention_flags_report(spark, folder))


def monthly_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_activity(_wh(spark, folder).fct_orders)


def lapsed_contractors_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return metrics.lapsed_contractors(w.fct_orders, w.dim_contractors)


def recent_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.recent_orders(RawTables(spark, folder).order_feed)


def contractor_spend_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.contractor_spend_summary(RawTables(spark, folder).order_feed)


def active_contractors_approx_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.active_contractors_approx(_wh(spark, folder).fct_orders)


def order_value_percentiles_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return metrics.order_value_percentiles_by_region(w.fct_orders, w.dim_contractors)


# ----------------------------------------------------------------------- checks


def unique_staged_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_wh(spark, folder).stg_orders, "order_id")


def staged_orders_without_time(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, folder).stg_orders, "created_at")


def staged_orders_bad_status(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(_wh(spark, folder).stg_orders, "status", quality.ORDER_STATUSES)


def staged_lines_without_order(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return quality.check_relationship(w.stg_order_items, "order_id", w.stg_orders, "order_id")


def negative_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_negative_total(_wh(spark, folder).fct_orders)


def completed_orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_completed_without_items(_wh(spark, folder).fct_orders)


def future_dated_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_future_dated(_wh(spark, folder).fct_orders)


def negative_count_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_negative_counts(_wh(spark, folder).fct_orders)


def fct_order_errors_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return quality.fct_order_errors(w.fct_orders, w.dim_contractors)


def amount_discrepancy_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warn_amount_discrepancy(_wh(spark, folder).fct_orders)


def volume_spike_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warn_volume_spike(_wh(spark, folder).fct_orders)


def calendar_spike_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.warn_calendar_spike(_wh(spark, folder).fct_orders)


def source_freshness_report(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    enforce: bool = False,
    now: dt.datetime = quality.DEFAULT_FRESHNESS_TIME,
) -> DataFrame:
    """Store and return how fresh the three raw feeds are; with ``enforce`` an error grade then fails the run."""
    raw = RawTables(spark, folder)
    grades = quality.source_freshness({name: raw.feed(name) for name in FEED_COLUMNS}, now)
    stored = publish_table(spark, grades, store or new_run_folder(spark, "source_freshness"))
    return quality.raise_on_stale(stored) if enforce else stored


def quality_report_job(spark: SparkSession, folder: str, store: str | None = None, enforce: bool = False) -> DataFrame:
    """Store and return all declared column tests and both suites.

    With ``enforce`` a failed test of severity error then fails the run. Fact,
    dimension and mart are stored first and tested as stored, so their many
    tests don't build them again from the raw feeds.
    """
    w = _wh(spark, folder)
    root = store or new_run_folder(spark, "quality_report")
    fct = store_fct_orders(spark, w.fct_orders, f"{root}/fct_orders")
    dim = publish_table(spark, marts.dim_contractors(w.stg_contractors, fct, w.as_of), f"{root}/dim_contractors")
    mart = publish_table(spark, marts.mart_contractor_metrics(dim, fct, w.as_of), f"{root}/mart_contractor_metrics")
    models = {
        "stg_orders": w.stg_orders,
        "stg_contractors": w.stg_contractors,
        "stg_order_items": w.stg_order_items,
        "fct_orders": fct,
        "dim_contractors": dim,
        "mart_contractor_metrics": mart,
    }
    suites = [
        ("fct_order_errors", "error", quality.fct_order_errors(fct, dim)),
        ("amount_discrepancy", "warn", quality.warn_amount_discrepancy(fct)),
        ("volume_spike", "warn", quality.warn_volume_spike(fct, metrics.DEFAULT_AS_OF)),
    ]
    report = publish_table(spark, quality.quality_report(models, suites).coalesce(1), f"{root}/report")
    return quality.raise_on_blocking_failures(report) if enforce else report


def spend_agreement_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return quality.spend_agreement_audit(
        w.dim_contractors, w.mart_contractor_metrics, metrics.regional_aov(w.fct_orders, w.dim_contractors)
    )


def late_drop_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.late_drop_report(_wh(spark, folder).stg_orders)


def order_status_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return arrivals.order_status_latency(w.stg_orders, w.dim_contractors)


def product_spend_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return metrics.product_spend_concentration(w.stg_order_items, w.fct_orders)


# ------------------------------------------------------- reports over earlier states


def contractor_plan_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.contractor_plan_history(_wh(spark, folder).stg_contractors)


def spend_by_plan_report(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return history.spend_by_plan_when_ordered(w.fct_orders, history.contractor_plan_history(w.stg_contractors))


def closed_month_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.closed_month_restatement(_wh(spark, folder).stg_orders)


def revenue_movements_report(spark: SparkSession, folder: str) -> DataFrame:
    return history.revenue_movements(_wh(spark, folder).fct_orders)


# --------------------------------------------------------- reports over stored models


def store_report_models(w: Warehouse, root: str) -> None:
    """Store the order fact and the contractor dimension built from it as one new version."""
    store = Store(w.spark, root)
    schemas = {"fct_orders": w.fct_orders.schema.json()}
    written = {"fct_orders": store.write("fct_orders", w.fct_orders, FACT_PARTITION)}
    fct = StoredTable(w.spark, root, "fct_orders").read_folders(written["fct_orders"], w.fct_orders.schema)
    dim = marts.dim_contractors(w.stg_contractors, fct, w.as_of)
    schemas["dim_contractors"] = dim.schema.json()
    written["dim_contractors"] = store.write("dim_contractors", dim, None)
    store.publish(schemas, written, {})


def stored_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the four business reports from one version of the stored fact and dimension."""
    fct, dim = StoredTable(spark, root, "fct_orders"), StoredTable(spark, root, "dim_contractors")
    dim.store = fct.store  # so that a version published just now can't come between the two
    return metrics.metrics_report(fct.read(), dim.read())


def metrics_report_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the models of a tables folder, then report from what is stored."""
    root = root or new_run_folder(spark, "metrics_report")
    store_report_models(_wh(spark, folder), root)
    return stored_metrics_report(spark, root)
