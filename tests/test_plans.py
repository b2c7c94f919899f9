"""Plan shape: built-ins only, no cartesian products, pruning reaches the scan."""

import os

from helpers import completed

from ledgerlark.operators import features, history, metrics, quality
from ledgerlark.plans import churn, reports
from ledgerlark.plans.warehouse import Warehouse, store_fct_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_no_cartesian(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    for df in [
        reports.mrr_trend_report(spark, folder),
        reports.fct_order_errors_report(spark, folder),
        churn.churn_features_view(spark, folder),
        churn.labelled_features(spark, folder),
        reports.quality_report_job(spark, folder),
    ]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_month_filter_prunes_stored_fact(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    stored = store_fct_orders(spark, Warehouse(spark, folder).fct_orders, scratch)
    plan = _plan(metrics.mrr_trend(stored))
    assert "PartitionFilters: [isnotnull(created_month" in plan
    assert "ReadSchema" in plan and "line_item_count" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_raw_scan_reads_only_needed_columns(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    plan = _plan(reports.mrr_trend_report(spark, folder))
    assert "order_items" not in plan
    order_scan = [line for line in plan.split("\n") if "order_feed.parquet" in line][0]
    assert "po_number" not in order_scan


def _small_warehouse(spark) -> Warehouse:
    o, i, c = completed(spark, [("O1", "C1", "2024-01-05", "completed"), ("O2", "C2", "2024-01-06", "completed")])
    return Warehouse(spark, feeds={"order_feed": o, "order_items": i, "contractors": c})


def test_plan_periods_are_not_broadcast(spark):
    w = _small_warehouse(spark)
    plan = _plan(history.spend_by_plan_when_ordered(w.fct_orders, history.contractor_plan_history(w.stg_contractors)))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_fact_errors_hold_no_table_of_all_orders(spark):
    fct = spark.range(3).selectExpr(
        "string(id) order_id", "'C1' contractor_id", "now() created_at", "'completed' status", "true is_completed",
        "1.0 order_total_amount", "1L line_item_count", "1L total_units",
    )
    plan = _plan(quality.fct_order_errors(fct, spark.createDataFrame([("C1",)], "contractor_id string")))
    assert plan.count("Range (") == 1 and "HashAggregate(keys=[order_id" not in plan


def test_one_snapshot_moves_no_rows_dealt_out_by_contractor(spark):
    w = _small_warehouse(spark)
    days, dim = features.order_days(w.fct_orders).persist(), w.dim_contractors.persist()
    try:
        days.count(), dim.count()
        plan = _plan(features.churn_features(dim.hint("merge"), w.fct_orders, [features.DEFAULT_SNAPSHOTS[-1]], days))
        assert "Exchange" not in plan.split("InMemoryRelation")[0]
    finally:
        days.unpersist()
        dim.unpersist()
