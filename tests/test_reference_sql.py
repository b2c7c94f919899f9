"""Each query against its DuckDB statement over the small and the odd table sets."""

import os

import pytest
from oracle_compare import compare

from ledgerlark.plans import churn, operations, reports, staging, warehouse
from ledgerlark.plans.reference_sql import oracle_queries

JOBS = {
    "stg_orders": reports.stg_orders_view,
    "stg_contractors": reports.stg_contractors_view,
    "stg_order_items": reports.stg_order_items_view,
    "order_item_totals": reports.order_item_totals_view,
    "fct_orders": warehouse.build_fct_orders,
    "dim_contractors": warehouse.build_dim_contractors,
    "order_frequency": reports.order_frequency_view,
    "mart_contractor_metrics": warehouse.build_mart,
    "upsert_fct_orders": warehouse.upsert_fct_orders_demo,
    "warehouse_model_build": warehouse.warehouse_model_build_job,
    "mrr_trend": reports.mrr_trend_report,
    "regional_aov": reports.regional_aov_report,
    "retention_flags": reports.retention_flags_report,
    "retention_by_plan": reports.retention_by_plan_report,
    "retention_by_cohort_month": reports.retention_by_cohort_month_report,
    "monthly_activity": reports.monthly_activity_report,
    "lapsed_contractors": reports.lapsed_contractors_report,
    "recent_orders": reports.recent_orders_report,
    "contractor_spend_summary": reports.contractor_spend_summary_report,
    "read_raw_feed": staging.read_order_feed,
    "ingest_orders": staging.ingest_orders_view,
    "ingest_contractors": staging.ingest_contractors_view,
    "ingest_order_items": staging.ingest_order_items_view,
    "stamp_load_time": staging.stamp_contractors,
    "write_staging": staging.write_staged_orders,
    "staging_rejects": staging.quarantine_rejects,
    "cleaning_path_divergence": staging.cleaning_divergence,
    "check_unique": reports.unique_staged_order_ids,
    "check_not_null": reports.staged_orders_without_time,
    "check_accepted_values": reports.staged_orders_bad_status,
    "check_relationship": reports.staged_lines_without_order,
    "check_negative_total": reports.negative_total_orders,
    "check_completed_without_items": reports.completed_orders_without_items,
    "check_future_dated": reports.future_dated_orders,
    "check_negative_counts": reports.negative_count_orders,
    "fct_order_errors": reports.fct_order_errors_report,
    "warn_amount_discrepancy": reports.amount_discrepancy_warnings,
    "warn_volume_spike": reports.volume_spike_warnings,
    "warn_calendar_spike": reports.calendar_spike_warnings,
    "source_freshness": lambda s, f: reports.source_freshness_report(s, f, enforce=False),
    "failure_alarm": operations.failure_alarm_report,
    "duration_alarm": operations.duration_alarm_report,
    "snapshot_spine": churn.snapshot_spine_view,
    "rfm_features": churn.rfm_features_view,
    "trend_features": churn.trend_features_view,
    "profile_features": churn.profile_features_view,
    "regularity_features": churn.regularity_features_view,
    "churn_features": churn.churn_features_view,
    "churn_labels": churn.churn_labels_view,
    "churn_training_set": churn.training_set_view,
    "point_in_time_join": churn.labelled_features,
    "conform_features": churn.conform_features_view,
    "append_feature_snapshots": churn.append_snapshots_in_two_writes,
    "churn_feature_store_build": churn.churn_feature_store_build,
    "spend_agreement_audit": reports.spend_agreement_report,
    "publish_table": warehouse.publish_dimension,
    "quality_report": reports.quality_report_job,
    "staging_ingest_job": staging.staging_ingest_job,
    "product_spend_concentration": reports.product_spend_concentration_job,
    "raw_schema_crawl": staging.crawl_raw_tables,
    "order_status_latency": reports.order_status_latency_job,
    "contractor_plan_history": reports.contractor_plan_history_report,
    "spend_by_plan_when_ordered": reports.spend_by_plan_report,
    "closed_month_restatement": reports.closed_month_restatement_report,
    "revenue_movements": reports.revenue_movements_report,
    "job_reliability_report": operations.job_reliability_report,
    "metrics_report_run": reports.metrics_report_run,
}

def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [p for p in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(p)]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    sql = oracle_queries()[name]
    problem = compare(JOBS[name](spark, folder), folder, sql)
    assert problem is None, problem
