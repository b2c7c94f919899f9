"""Feed arrival reports against hand-computed answers."""

import datetime as dt

from helpers import contractors, items, orders

from ledgerlark.operators import arrivals
from ledgerlark.plans.warehouse import Warehouse


def _wh(spark):
    o = orders(spark, [
        ("O1", "C1", "2024-01-01 10:00:00", "pending", "1.00", 0),
        ("O1", "C1", "2024-01-01 10:00:00", "completed", "1.00", 3),
        ("O2", "C1", "2023-12-20 10:00:00", "pending", "1.00", 0),
        ("O2", "C1", "2023-12-20 10:00:00", "cancelled", "1.00", 1),
        ("O3", "C2", "2024-01-01 10:00:00", "completed", "1.00", 0),
        ("O4", "C2", "bad date", "completed", "1.00", 0),
    ])
    c = contractors(spark, [("C1", "A", "West", "starter", "2023-01-01"), ("C2", "B", "East", "starter", "2023-01-01")])
    return Warehouse(spark, feeds={"order_feed": o, "order_items": items(spark, []), "contractors": c})


def test_late_drop_report(spark):
    rows = {r["order_month"]: r for r in arrivals.late_drop_report(_wh(spark).stg_orders).collect()}
    # Drops land on 2024-01-02 (day 0): O1 and O3 one day late, O2 thirteen.
    assert rows[dt.date(2024, 1, 1)]["orders"] == 2 and rows[dt.date(2024, 1, 1)]["late_pct"] == 0.0
    assert rows[dt.date(2023, 12, 1)]["max_delay_days"] == 13 and rows[dt.date(2023, 12, 1)]["late_pct"] == 100.0


def test_order_status_latency(spark):
    w = _wh(spark)
    rows = {(r["region"], r["final_status"]): r for r in arrivals.order_status_latency(w.stg_orders, w.dim_contractors).collect()}
    assert rows[("west", "completed")]["avg_latency_days"] == 3.0
    assert rows[("west", "cancelled")]["avg_latency_days"] == 1.0
    assert ("east", "completed") not in rows


def test_latency_runs_to_the_first_settled_load_after_pending(spark):
    # Made up for the test: settled, reopened and settled again; then a status that settles nothing.
    o = orders(spark, [("O1", "C1", "2024-01-01 10:00:00", s, "1.00", d) for d, s in enumerate(["completed", "pending", "completed", "refunded"])])
    c = contractors(spark, [("C1", "A", "West", "starter", "2023-01-01")])
    w = Warehouse(spark, feeds={"order_feed": o, "order_items": items(spark, []), "contractors": c})
    [row] = arrivals.order_status_latency(w.stg_orders, w.dim_contractors).collect()
    assert (row["final_status"], row["orders"], row["avg_latency_days"]) == ("completed", 1, 1.0)
