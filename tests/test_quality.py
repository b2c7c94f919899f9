"""Checks fail on bad rows and pass on good ones; warnings, freshness and the report."""

import datetime as dt

from helpers import completed, orders

from ledgerlark.operators import alarms, quality
from ledgerlark.plans.warehouse import Warehouse


def _wh(spark, o, i, c):
    return Warehouse(spark, feeds={"order_feed": o, "order_items": i, "contractors": c})


def test_fact_errors_fire_and_pass(spark):
    o, i, c = completed(spark, [("O1", "C1", "2024-01-01", "completed"), ("O2", "C1", "2024-01-02", "completed")])
    w = _wh(spark, o, i, c)
    assert quality.fct_order_errors(w.fct_orders, w.dim_contractors).count() == 0
    # Made up for the test: an order of an unknown contractor, dated ahead, and one with a corrupted time.
    bad = orders(spark, [
        ("O3", "C404", "2024-07-02 00:00:01", "void", "1.00"),
        ("O4", "C1", "garbage", "completed", "1.00"),
    ])
    w2 = _wh(spark, o.unionByName(bad), i, c)
    got = {(r["failing_key"], r["test_name"]) for r in quality.fct_order_errors(w2.fct_orders, w2.dim_contractors).collect()}
    assert got == {
        ("O3", "missing_contractor_in_dim"), ("O3", "invalid_status"), ("O3", "future_dated_order"),
        ("O4", "null_created_at"), ("O4", "completed_order_no_line_items"),
    }


def test_errors_on_a_tampered_fact(spark):
    fct = spark.createDataFrame(
        [("O1", None, None, -1.0, -1, 0, True), ("O1", "C1", None, 2.0, 1, 1, True)],
        "order_id string, contractor_id string, created_at timestamp, order_total_amount double, "
        "line_item_count long, total_units long, is_completed boolean",
    ).selectExpr("*", "'completed' AS status")
    dim = spark.createDataFrame([("C1",)], "contractor_id string")
    got = sorted((r["failing_key"], r["test_name"]) for r in quality.fct_order_errors(fct, dim).collect())
    assert ("O1", "duplicate_order_id") in got and ("O1", "null_contractor_id") in got
    assert ("O1", "missing_contractor_in_dim") in got and ("O1", "negative_order_total") in got
    assert ("O1", "negative_counts") in got
    assert quality.check_negative_total(fct).count() == 1 and quality.check_negative_counts(fct).count() == 1


def test_generic_checks(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "X"), (None, "y")], "k string, v string")
    assert [(r["key_value"], r["row_count"]) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert quality.check_not_null(df, "v").count() == 1
    assert {r["v"] for r in quality.check_accepted_values(df, "v", ["x", "y"]).collect()} == {"X"}
    parent = spark.createDataFrame([("x",)], "p string")
    assert {r["v"] for r in quality.check_relationship(df, "v", parent, "p").collect()} == {"X", "y"}


def test_volume_spike_is_strict(spark):
    specs = [("A1", "C1", "2024-01-05", "completed"), ("A2", "C1", "2024-03-05", "pending")]
    specs += [(f"B{n}", "C1", "2024-06-05", "completed") for n in range(3)]
    specs += [("D1", "C2", "2024-05-05", "completed"), ("D2", "C2", "2024-05-06", "completed")]
    specs += [(f"E{n}", "C2", "2024-06-05", "completed") for n in range(7)]
    o, i, c = completed(spark, specs)
    w = _wh(spark, o, i, c)
    rows = {r["contractor_id"]: r for r in quality.warn_volume_spike(w.fct_orders).collect()}
    assert set(rows) == {"C2"} and rows["C2"]["baseline"] == 2.0 and rows["C2"]["order_count"] == 7


def test_calendar_spike_counts_empty_weeks(spark):
    specs = [(f"A{n}", "C1", (dt.date(2024, 4, 1) + dt.timedelta(days=7 * (n % 12))).isoformat(), "completed") for n in range(24)]
    specs += [(f"B{n}", "C1", "2024-06-24", "completed") for n in range(7)]
    o, i, c = completed(spark, specs)
    w = _wh(spark, o, i, c)
    rows = quality.warn_calendar_spike(w.fct_orders).collect()
    assert [(r["period"], r["order_count"], r["baseline"]) for r in rows] == [(dt.date(2024, 6, 24), 7, 2.0)]


def test_freshness_boundaries(spark):
    now = dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc)

    def feed(hours):
        return spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "_loaded_at timestamp")

    empty = spark.createDataFrame([], "_loaded_at timestamp")
    report = quality.source_freshness(
        {"a": feed(24), "b": feed(24 + 1 / 3600), "c": feed(48), "d": feed(48 + 1 / 3600), "e": empty}, now
    )
    assert {r["feed"]: r["status"] for r in report.collect()} == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "e": "error"}


def test_quality_report_counts(spark):
    o, i, c = completed(spark, [("O1", "C1", "2024-01-01", "completed"), ("O1", "C1", "2024-01-01", "completed")])
    w = _wh(spark, o, i, c)
    models = {
        "stg_orders": w.stg_orders, "stg_contractors": w.stg_contractors, "stg_order_items": w.stg_order_items,
        "fct_orders": w.fct_orders, "dim_contractors": w.dim_contractors, "mart_contractor_metrics": w.mart_contractor_metrics,
    }
    report = {(r["model"], r["column_name"], r["test_name"]): r for r in quality.quality_report(models).collect()}
    assert len(report) == 32
    assert report[("stg_orders", "order_id", "unique")]["failures"] == 1
    assert report[("stg_orders", "order_id", "unique")]["status"] == "fail"
    assert report[("fct_orders", "order_id", "unique")]["status"] == "pass"


def test_alarm_windows(spark):
    logs = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 5), "Job failed: x"), (dt.datetime(2024, 1, 1, 0, 4, 59), "Job  failed"),
         (dt.datetime(2024, 1, 1, 0, 9, 59), "boom Job failed"), (dt.datetime(2024, 1, 1, 0, 1), None)],
        "ts timestamp, message string",
    )
    rows = alarms.failure_alarm(logs).collect()
    assert [(r["window_start"], r["failures"]) for r in rows] == [(dt.datetime(2024, 1, 1, 0, 5), 2)]
    metrics = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), "j", 3_600_000), (dt.datetime(2024, 1, 1, 1, 0), "j", 3_600_001), (dt.datetime(2024, 1, 1, 1, 30), "j", None)],
        "ts timestamp, job_name string, elapsed_ms long",
    )
    got = sorted((r["window_start"].hour, r["state"]) for r in alarms.duration_alarm(metrics).collect())
    assert got == [(0, "OK"), (1, "ALARM")]
