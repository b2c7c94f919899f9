"""Churn features against a brute-force computation, plus no-leakage and as-of laws."""

import datetime as dt
import math
import random
import statistics

from helpers import contractors, items, orders

from ledgerlark.operators import features as fe
from ledgerlark.plans.warehouse import Warehouse

DATES = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def _random_feeds(spark, seed=3, n_orders=300):
    rng = random.Random(seed)
    specs = []
    for n in range(n_orders):
        day = dt.date(2023, 10, 1) + dt.timedelta(days=rng.randrange(0, 200))
        status = rng.choice(["completed"] * 4 + ["cancelled", "pending"])
        amount = f"{rng.randrange(1, 100000) / 100:.2f}"
        specs.append((f"O{n}", f"C{rng.randrange(1, 8)}", f"{day} 09:00:00", status, amount))
    # Same-day completed orders of one contractor give zero gaps.
    specs += [("S1", "C1", "2024-01-10 08:00:00", "completed", "5.00"), ("S2", "C1", "2024-01-10 09:00:00", "completed", "7.00")]
    o = orders(spark, specs)
    c = contractors(spark, [(f"C{n}", f"Shop {n}", "West", "professional", "2023-11-15") for n in range(1, 9)])
    return Warehouse(spark, feeds={"order_feed": o, "order_items": items(spark, []), "contractors": c}), specs


def _brute(specs, cid, s):
    vis = [(dt.date.fromisoformat(d[:10]), st, float(a)) for _, c, d, st, a in specs if c == cid and dt.date.fromisoformat(d[:10]) <= s]
    done = sorted(v for v in vis if v[1] == "completed")
    gaps = [(b[0] - a[0]).days for a, b in zip(done, done[1:])]
    return {
        "days_since_last_order": (s - max(v[0] for v in vis)).days if vis else 999,
        "orders_l30d": sum(1 for v in done if v[0] >= s - dt.timedelta(days=30)),
        "orders_lifetime": len(done),
        "spend_lifetime": round(sum(v[2] for v in done), 2),
        "order_count_mom_delta": sum(1 for v in done if v[0] >= s - dt.timedelta(days=30))
        - sum(1 for v in done if s - dt.timedelta(days=60) <= v[0] <= s - dt.timedelta(days=31)),
        "avg_days_between_orders": statistics.mean(gaps) if len(gaps) >= 1 else None,
        "stddev_days_between_orders": statistics.stdev(gaps) if len(gaps) >= 2 else None,
        "cancelled_orders_lifetime": sum(1 for v in vis if v[1] == "cancelled"),
    }


def test_features_match_brute_force(spark):
    w, specs = _random_feeds(spark)
    rows = fe.churn_features(w.dim_contractors, w.fct_orders, DATES).collect()
    assert len(rows) == 8 * len(DATES)
    for r in rows:
        want = _brute(specs, r["record_id"], r["event_time"])
        for k, v in want.items():
            got = r[k]
            if v is None or got is None:
                assert got is None and v is None, (r["record_id"], r["event_time"], k, got, v)
            else:
                assert math.isclose(float(got), float(v), rel_tol=1e-9, abs_tol=1e-9), (r["record_id"], k, got, v)
        assert r["days_on_platform"] == (r["event_time"] - dt.date(2023, 11, 15)).days


def test_no_leakage(spark):
    w, specs = _random_feeds(spark)
    base = {(r["record_id"], r["event_time"]): r for r in fe.churn_features(w.dim_contractors, w.fct_orders, DATES).collect()}
    later = specs + [(f"L{n}", "C2", "2024-04-01 00:00:00", "completed", "999.00") for n in range(5)]
    c = contractors(spark, [(f"C{n}", f"Shop {n}", "West", "professional", "2023-11-15") for n in range(1, 9)])
    w2 = Warehouse(spark, feeds={"order_feed": orders(spark, later), "order_items": items(spark, []), "contractors": c})
    again = {(r["record_id"], r["event_time"]): r for r in fe.churn_features(w2.dim_contractors, w2.fct_orders, DATES).collect()}
    assert base == again


def test_labels_window_and_training_set(spark):
    specs = [
        ("O1", "C1", "2024-01-31 10:00:00", "completed", "1"),
        ("O2", "C2", "2024-04-30 10:00:00", "completed", "1"),
        ("O3", "C3", "2024-05-01 10:00:00", "completed", "1"),
    ]
    c = contractors(spark, [(f"C{n}", f"Shop {n}", "West", "starter", "2023-01-01") for n in range(1, 4)])
    w = Warehouse(spark, feeds={"order_feed": orders(spark, specs), "order_items": items(spark, []), "contractors": c})
    labels = {(r["record_id"], r["event_time"]): r["churned"] for r in fe.churn_labels(w.dim_contractors, w.fct_orders, DATES + [dt.date(2024, 4, 30)]).collect()}
    s = dt.date(2024, 1, 31)
    assert labels[("C1", s)] == 1
    assert labels[("C2", s)] == 0
    assert labels[("C3", s)] == 1
    assert labels[("C1", dt.date(2024, 4, 30))] is None
    training = fe.churn_training_set(fe.churn_features(w.dim_contractors, w.fct_orders, DATES), fe.churn_labels(w.dim_contractors, w.fct_orders, DATES))
    assert training.columns[-1] == "churned" and training.count() == 9


def test_point_in_time_join_takes_whole_row(spark):
    feats = spark.createDataFrame(
        [("C1", dt.date(2024, 1, 31), 5.0), ("C1", dt.date(2024, 2, 29), None), ("C2", dt.date(2024, 3, 31), 1.0)],
        "record_id string, event_time date, x double",
    )
    labels = spark.createDataFrame(
        [("C1", dt.date(2024, 1, 30), 1), ("C1", dt.date(2024, 2, 29), 0), ("C1", dt.date(2024, 2, 29), 1),
         ("C1", dt.date(2024, 3, 15), None), ("C3", dt.date(2024, 3, 31), 0)],
        "record_id string, label_date date, churned int",
    )
    got = sorted(
        ((r["record_id"], r["label_date"], r["churned"], r["feature_time"], r["x"]) for r in fe.point_in_time_join(labels, feats).collect()),
        key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2]),
    )
    assert got == [
        ("C1", dt.date(2024, 1, 30), 1, None, None),
        ("C1", dt.date(2024, 2, 29), 0, dt.date(2024, 2, 29), None),
        ("C1", dt.date(2024, 2, 29), 1, dt.date(2024, 2, 29), None),
        ("C1", dt.date(2024, 3, 15), None, dt.date(2024, 2, 29), None),
        ("C3", dt.date(2024, 3, 31), 0, None, None),
    ]


def test_conform_types(spark):
    w, _ = _random_feeds(spark)
    conformed = fe.conform_features(fe.churn_features(w.dim_contractors, w.fct_orders, DATES))
    types = dict(conformed.dtypes)
    assert types["event_time"] == "string" and types["plan_tier"] == "bigint" and types["spend_l30d"] == "double"
    assert conformed.first()["event_time"] in {d.isoformat() for d in DATES}


def test_helpers_for_dates():
    assert fe.month_ends(dt.date(2023, 3, 1), dt.date(2024, 3, 31)) == fe.DEFAULT_SNAPSHOTS
    fridays = fe.weekly_dates(dt.date(2023, 1, 6), dt.date(2024, 6, 28))
    assert fridays[0] == dt.date(2023, 1, 6) and fridays[-1] == dt.date(2024, 6, 28) and len(fridays) == 78
