"""Fact, dimension and mart semantics on small hand-built feeds."""

import datetime as dt
from decimal import Decimal

from helpers import completed, contractors, items, orders

from ledgerlark.operators import cleaning, marts
from ledgerlark.plans.warehouse import Warehouse


def _wh(spark, o, i, c):
    return Warehouse(spark, feeds={"order_feed": o, "order_items": i, "contractors": c})


def test_fact_uses_newest_versions(spark):
    o = orders(spark, [
        ("O1", "C1", "2024-01-05 10:00:00", "pending", "30.00", 0),
        ("O1", "C1", "2024-02-05 10:00:00", "completed", "30.01", 3),
        ("O2", "C1", "2024-01-06 10:00:00", "completed", "20.02", 0),
        ("O3", "C1", "2024-01-07 10:00:00", "completed", "5.00", 0),
    ])
    i = items(spark, [
        ("I1", "O1", "P1", "1", "10.00", 0),
        ("I1", "O1", "P1", "3", "10.00", 4),
        ("I2", "O2", "P1", "2", "10.00", 0),
        ("I9", "O9", "P1", "1", "1.00", 0),
    ])
    w = _wh(spark, o, i, contractors(spark, []))
    fct = {r["order_id"]: r for r in w.fct_orders.collect()}
    assert set(fct) == {"O1", "O2", "O3"}
    assert fct["O1"]["status"] == "completed" and fct["O1"]["created_month"] == dt.date(2024, 2, 1)
    assert fct["O1"]["calculated_total_amount"] == Decimal("30.00") and fct["O1"]["total_units"] == 3
    assert fct["O1"]["amount_variance"] == Decimal("0.01") and not fct["O1"]["has_amount_discrepancy"]
    assert fct["O2"]["amount_variance"] == Decimal("0.02") and fct["O2"]["has_amount_discrepancy"]
    assert fct["O3"]["line_item_count"] == 0 and fct["O3"]["calculated_total_amount"] == Decimal("0.00")


def test_activity_bands(spark):
    as_of = dt.date(2024, 6, 30)
    gaps = [30, 31, 60, 61, 90, 91]
    specs = [(f"O{n}", f"C{n}", (as_of - dt.timedelta(days=g)).isoformat(), "completed") for n, g in enumerate(gaps, 1)]
    specs.append(("O7", "C7", "2024-06-29", "cancelled"))
    o, i, c = completed(spark, specs)
    dim = {r["contractor_id"]: r for r in _wh(spark, o, i, c).dim_contractors.collect()}
    got = {cid: (r["activity_status"], r["is_at_churn_risk"]) for cid, r in dim.items()}
    assert got["C1"] == ("active", False)
    assert got["C2"] == ("at_risk", False)
    assert got["C3"] == ("at_risk", False)
    assert got["C4"] == ("at_risk", True)
    assert got["C5"] == ("at_risk", True)
    assert got["C6"] == ("churned", True)
    assert got["C7"] == ("never_ordered", True)
    assert dim["C7"]["lifetime_order_count"] is None and dim["C7"]["lifetime_spend"] is None


def test_order_frequency_counts_same_day_orders(spark):
    o, i, c = completed(spark, [
        ("O1", "C1", "2024-01-01", "completed"),
        ("O2", "C1", "2024-01-01", "completed"),
        ("O3", "C1", "2024-01-11", "completed"),
        ("O4", "C2", "2024-01-01", "completed"),
        ("O5", "C2", "2024-08-01", "completed"),
    ])
    w = _wh(spark, o, i, c)
    freq = {r["contractor_id"]: r["avg_days_between_orders"] for r in marts.order_frequency(w.fct_orders).collect()}
    assert freq == {"C1": 5.0}


def test_mart_rounding_and_defaults(spark):
    o = orders(spark, [
        ("O1", "C1", "2024-01-01 10:00:00", "completed", "1.00"),
        ("O2", "C1", "2024-01-02 10:00:00", "completed", "1.01"),
        ("O3", "C1", "2024-01-03 10:00:00", "cancelled", "9.00"),
        ("O4", "C1", "2024-08-03 10:00:00", "completed", "9.00"),
    ])
    c = contractors(spark, [("C1", "Shop", "West", "starter", "2023-01-01"), ("C2", "Quiet", "East", "starter", "2023-01-01")])
    w = _wh(spark, o, items(spark, []), c)
    mart = {r["contractor_id"]: r for r in w.mart_contractor_metrics.collect()}
    assert mart["C1"]["avg_order_value"] == Decimal("1.01")
    assert mart["C1"]["total_orders"] == 3 and mart["C1"]["cancellation_rate_pct"] == 33.3
    assert mart["C1"]["avg_days_between_orders"] == 1.0
    assert mart["C1"]["last_order_date"] == dt.date(2024, 1, 3)
    assert mart["C2"]["total_orders"] == 0 and mart["C2"]["total_spend"] == Decimal("0.00")
    assert mart["C2"]["avg_order_value"] is None and mart["C2"]["cancellation_rate_pct"] is None


def test_newest_version_keeps_columns(spark):
    raw = contractors(spark, [("C1", "Old", "West", "starter", "2023-01-01", 0), ("C1", "New", "East", "enterprise", "2023-01-01", 5)])
    staged = cleaning.stg_contractors(raw)
    newest = marts.newest_version(staged, "contractor_id").collect()
    assert len(newest) == 1 and newest[0]["contractor_name"] == "New"
    assert marts.newest_version(staged, "contractor_id").columns == staged.columns
