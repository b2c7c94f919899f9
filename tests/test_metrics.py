"""Reports: revenue trend, retention, lapsed accounts and raw-feed views."""

import datetime as dt
from decimal import Decimal

from helpers import completed, orders

from ledgerlark.operators import metrics
from ledgerlark.plans.warehouse import Warehouse


def _wh(spark, o, i, c):
    return Warehouse(spark, feeds={"order_feed": o, "order_items": i, "contractors": c})


def test_mrr_trend_gaps_and_zero_revenue(spark):
    o, i, c = completed(spark, [
        ("O1", "C1", "2023-12-31", "completed"),
        ("O2", "C1", "2024-01-15", "completed"),
        ("O3", "C2", "2024-01-20", "completed"),
        ("O4", "C1", "2024-03-10", "completed"),
        ("O5", "C1", "2024-07-01", "completed"),
    ])
    rows = metrics.mrr_trend(_wh(spark, o, i, c).fct_orders).collect()
    assert [r["month"] for r in rows] == ["2024-01", "2024-03"]
    assert rows[0]["mrr"] == Decimal("200.00") and rows[0]["mrr_growth_pct"] is None
    assert rows[0]["active_contractors"] == 2
    assert rows[1]["mrr_growth_pct"] == -50.0


def test_retention_boundaries(spark):
    specs = []
    for n, gap in enumerate([0, 1, 30, 31, 90, 91], 1):
        specs.append((f"A{n}", f"C{n}", "2024-01-01", "completed"))
        specs.append((f"B{n}", f"C{n}", (dt.date(2024, 1, 1) + dt.timedelta(days=gap)).isoformat(), "completed"))
    o, i, c = completed(spark, specs)
    w = _wh(spark, o, i, c)
    flags = {r["contractor_id"]: (r["retained_30d"], r["retained_60d"], r["retained_90d"]) for r in metrics.retention_flags(w.fct_orders, w.dim_contractors).collect()}
    assert flags == {"C1": (0, 0, 0), "C2": (1, 1, 1), "C3": (1, 1, 1), "C4": (0, 1, 1), "C5": (0, 0, 1), "C6": (0, 0, 0)}
    plan = metrics.retention_by_plan(metrics.retention_flags(w.fct_orders, w.dim_contractors)).collect()
    assert plan[0]["cohort_size"] == 6 and plan[0]["retention_30d_pct"] == 33.3 and plan[0]["retention_90d_pct"] == 66.7


def test_lapsed_contractors(spark):
    o, i, c = completed(spark, [
        ("O1", "C1", "2024-05-20", "completed"),
        ("O2", "C2", "2024-05-20", "completed"),
        ("O3", "C2", "2024-06-01", "completed"),
        ("O4", "C3", "2024-05-31", "completed"),
        ("O5", "C4", "2024-05-10", "cancelled"),
    ])
    w = _wh(spark, o, i, c)
    rows = metrics.lapsed_contractors(w.fct_orders, w.dim_contractors).collect()
    assert [r["contractor_id"] for r in rows] == ["C1", "C3"]
    assert rows[0]["days_since_last_order"] == 41 and rows[0]["flag"] == "lapsed_last_30d"


def test_recent_orders_sorts_text(spark):
    raw = orders(spark, [
        ("O1", "C1", "2024-06-30 10:00:00", "completed", "1"),
        ("O2", "C1", "yesterday", "completed", "1"),
        ("O3", "C1", None, "completed", "1"),
        ("O0", "C1", "2024-06-30 10:00:00", "completed", "1"),
    ])
    assert [r["order_id"] for r in metrics.recent_orders(raw, 3).collect()] == ["O2", "O0", "O1"]


def test_spend_summary_matches_status_exactly(spark):
    raw = orders(spark, [
        ("O1", "C1", "2024-06-30", "completed", "1.005"),
        ("O2", "C1", "2024-06-30", " Completed", "5"),
        ("O3", None, "2024-06-30", "completed", "x"),
    ])
    rows = {r["contractor_id"]: (r["order_count"], r["total_spend"]) for r in metrics.contractor_spend_summary(raw).collect()}
    assert rows == {"C1": (1, Decimal("1.01")), None: (1, None)}


def test_approximate_distinct_is_exact_when_small(spark):
    specs = [(f"O{n}", f"C{n % 9 + 1}", "2024-01-05", "completed") for n in range(40)]
    o, i, c = completed(spark, specs)
    rows = metrics.active_contractors_approx(_wh(spark, o, i, c).fct_orders).collect()
    assert [(r["order_count"], r["active_contractors_est"]) for r in rows] == [(40, 9)]


def test_approximations_keep_their_bounds(spark, tables_root):
    import math
    import os

    from pyspark.sql import functions as F

    w = Warehouse(spark, os.path.join(tables_root, "sf0.01"))
    fct = w.fct_orders
    est = {r["month"]: r["active_contractors_est"] for r in metrics.active_contractors_approx(fct).collect()}
    exact = {
        r[0]: r[1]
        for r in fct.where("is_completed AND created_date IS NOT NULL")
        .groupBy(F.trunc("created_date", "month"))
        .agg(F.count_distinct("contractor_id"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert est[month] == n if n < 100 else abs(est[month] - n) <= 0.05 * n
    values: dict = {}
    completed = fct.where("is_completed").join(w.dim_contractors.select("contractor_id", "region"), "contractor_id")
    for r in completed.select("region", "order_total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in metrics.order_value_percentiles_by_region(fct, w.dim_contractors).collect():
        ordered = sorted(values[row["region"]])
        n = len(ordered)
        assert row["order_count"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(ordered) if v == row[col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_product_spend_concentration(spark):
    from helpers import items

    o, _, c = completed(spark, [("O1", "C1", "2024-01-05", "completed"), ("O2", "C1", "2024-01-06", "completed"), ("O3", "C1", "2024-01-07", "cancelled")])
    i = items(spark, [
        ("I1", "O1", "P1", "3", "10.00"), ("I2", "O1", "P2", "1", "5.00"), ("I3", "O2", "P3", "1", "5.00"),
        ("I4", "O3", "P9", "100", "1.00"), ("I1", "O1", "P1", "1", "10.00", 2),
    ])
    w = _wh(spark, o, i, c)
    rows = metrics.product_spend_concentration(w.stg_order_items, w.fct_orders, top_n=2).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["products"] == 3 and r["line_spend"] == Decimal("20.00") and r["top_spend"] == Decimal("15.00")
    assert r["top_product"] == "P1" and r["top_share_pct"] == 75.0 and r["top_product_share_pct"] == 50.0
