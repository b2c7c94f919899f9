"""Plan periods, closed months, revenue movements, job reliability and stored reports, worked by hand."""

import datetime as dt
from decimal import Decimal

from helpers import contractors, items, loaded, orders

from ledgerlark.operators import history, metrics, reliability
from ledgerlark.plans import reports
from ledgerlark.plans.warehouse import Warehouse


def _warehouse(spark, order_rows, contractor_rows=()):
    feeds = {"order_feed": orders(spark, order_rows), "order_items": items(spark, []), "contractors": contractors(spark, list(contractor_rows))}
    return Warehouse(spark, feeds=feeds)


def _naive(day):
    return loaded(day).replace(tzinfo=None)


PLANS = [
    ("C1", "A", "West", "starter", "2023-01-01", 0),
    ("C1", "A", "West", "starter", "2023-01-01", 0),
    ("C1", "A", "East", "Starter ", "2023-01-01", 2),  # moved, but kept its plan
    ("C1", "A", "East", None, "2023-01-01", 4),
    ("C1", "A", "East", "starter", "2023-01-01", 6),
    ("C2", "B", "East", None, "2023-01-01", 1),
]


def test_plan_periods_have_no_gaps_and_resent_rows_add_none(spark):
    got = history.contractor_plan_history(_warehouse(spark, [], PLANS).stg_contractors).orderBy("contractor_id", "valid_from")
    assert [tuple(r) for r in got.collect()] == [
        ("C1", "starter", _naive(0), _naive(4), False),
        ("C1", None, _naive(4), _naive(6), False),
        ("C1", "starter", _naive(6), None, True),
        ("C2", None, _naive(1), None, True),
    ]


def test_spend_goes_to_the_plan_of_the_order_time(spark):
    rows = [
        ("O1", "C1", "2024-01-01 00:00:00", "completed", "1.00"),  # before the first period
        ("O2", "C1", "2024-01-06 06:30:00", "completed", "2.00"),  # the second the second plan begins
        ("O3", "C1", "2024-01-06 06:29:59", "completed", "4.00"),
        ("O4", "C1", "2024-01-09 00:00:00", "completed", "8.00"),
        ("O5", "C9", "2024-01-09 00:00:00", "completed", "16.00"),  # no such contractor
        ("O6", "C1", "2024-01-09 00:00:00", "pending", "32.00"),
        ("O7", "C1", "no date", "completed", "64.00"),
    ]
    w = _warehouse(spark, rows, PLANS)
    got = history.spend_by_plan_when_ordered(w.fct_orders, history.contractor_plan_history(w.stg_contractors), shares=3)
    month = dt.date(2024, 1, 1)
    assert {tuple(r) for r in got.collect()} == {
        (month, "starter", 3, 1, Decimal("13.00")),
        (month, None, 2, 2, Decimal("18.00")),
    }


def test_restatement_compares_the_state_at_close_with_the_present(spark):
    # Day 31 is loaded on 2024-02-02, after January has closed.
    rows = [
        ("O1", "C1", "2024-01-05 10:00:00", "completed", "10.00", 4),
        ("O1", "C1", "2024-01-05 10:00:00", "completed", "12.00", 31),  # corrected after the close
        ("O2", "C1", "2024-01-06 10:00:00", "pending", "5.00", 5),
        ("O2", "C1", "2024-01-06 10:00:00", "completed", "5.00", 31),  # completed after the close
        ("O3", "C1", "2024-01-07 10:00:00", "completed", "3.00", 6),
        ("O3", "C1", "2024-02-01 10:00:00", "completed", "3.00", 31),  # moved to February
        ("O4", "C1", "2024-01-08 10:00:00", "pending", "9.00", 7),
        ("O5", "C1", None, "completed", "9.00", 7),
    ]
    got = history.closed_month_restatement(_warehouse(spark, rows).stg_orders).orderBy("created_month")
    january, february = (tuple(r) for r in got.collect())
    assert january == (dt.date(2024, 1, 1), Decimal("13.00"), Decimal("17.00"), Decimal("4.00"), 1, 1)
    assert february == (dt.date(2024, 2, 1), Decimal("3.00"), Decimal("3.00"), Decimal("0.00"), 0, 0)


def test_revenue_movements_add_up(spark):
    amounts = {"C1": {1: "10.00", 2: "15.00", 4: "5.00"}, "C2": {1: "7.00", 2: "3.00"}, "C3": {1: "0.00"}}
    rows = [(f"O{c}{m}", c, f"2024-{m:02}-03 10:00:00", "completed", a) for c, by in amounts.items() for m, a in by.items()]
    got = history.revenue_movements(_warehouse(spark, rows).fct_orders, dt.date(2024, 5, 31)).orderBy("created_month")
    assert [tuple(map(int, r[1:])) for r in got.collect()] == [
        # opening, new, returned, expansion, contraction, lost, closing
        (0, 17, 0, 0, 0, 0, 17),
        (17, 0, 0, 5, 4, 0, 18),
        (18, 0, 0, 0, 0, 18, 0),
        (0, 0, 5, 0, 0, 0, 5),
        (5, 0, 0, 0, 0, 5, 0),
    ]


def test_job_reliability(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    # Made up for the test: log lines of four runs, one of them repeated.
    lines = [
        (at(31, 23), "load", 1, "start"),
        (dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), "load", 1, "Job failed: disk full\ntrace"),
        (at(2), "load", 2, "Job failed: broken pipe"),
        (at(2), "load", 2, "Job failed: broken pipe"),
        (at(3), "load", 3, "job failed: not a failure line"),
        (at(4), "load", 4, None),
    ]
    readings = [("load", 1, 100), ("load", 1, 4_000_000), ("load", 2, None), ("load", 3, 3_600_000)]
    logs = spark.createDataFrame(lines, "ts timestamp, job_name string, run_id long, message string")
    gauges = spark.createDataFrame(readings, "job_name string, run_id long, elapsed_ms long")
    [row] = reliability.job_reliability(logs, gauges).collect()
    assert tuple(row) == ("load", dt.date(2024, 1, 1), 4, 2, 50.0, "broken pipe", 1, 3_800_000.0, 4_000_000)


def test_stored_reports_ignore_rows_that_arrive_later(spark, scratch):
    first = [("O1", "C1", "2024-05-05 10:00:00", "completed", "10.00", 4)]
    w = _warehouse(spark, first, PLANS)
    reports.store_report_models(w, scratch)
    before = {tuple(r) for r in reports.stored_metrics_report(spark, scratch).collect()}
    assert ("mrr_trend", "2024-05", "mrr", Decimal("10.00")) in before
    assert before == {tuple(r) for r in metrics.metrics_report(w.fct_orders, w.dim_contractors).collect()}
    later = _warehouse(spark, first + [("O2", "C1", "2024-05-06 10:00:00", "completed", "1.00", 9)], PLANS)
    assert before == {tuple(r) for r in reports.stored_metrics_report(spark, scratch).collect()}
    reports.store_report_models(later, scratch)
    assert before != {tuple(r) for r in reports.stored_metrics_report(spark, scratch).collect()}
