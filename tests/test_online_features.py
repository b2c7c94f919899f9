"""Features kept current by a stream equal those computed from all orders at once."""

from helpers import contractors, items, orders

from ledgerlark.operators import features
from ledgerlark.operators.marts import DEFAULT_AS_OF
from ledgerlark.plans.warehouse import Warehouse
from ledgerlark.streaming import online
from ledgerlark.streaming.online import read_current_features, run_online_features, update_features

WAVES = [
    [("O1", "C1", "2024-06-05 10:00:00", "completed", "8.00", 9), ("O2", "C1", "2024-05-01 10:00:00", "pending", "5.00", 0)],
    [
        ("O1", "C3", "2024-06-04 10:00:00", "pending", "7.00", 1),  # older than the known version
        ("O2", "C2", "2024-05-02 10:00:00", "completed", "5.00", 3),  # moves to another contractor
        ("O3", "C1", "2024-06-05 12:00:00", "cancelled", "1.00", 3),
    ],
    [("O3", "C1", None, "cancelled", "1.00", 4), ("O4", "C1", "2024-04-01 12:00:00", "completed", "2.00", 4)],
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_features_follow_each_order(spark, scratch):
    people = contractors(spark, [(f"C{n}", f"Shop {n}", "West", "starter", "2023-01-01") for n in range(1, 5)])
    everything = orders(spark, [row for wave in WAVES for row in wave])
    w = Warehouse(spark, feeds={"order_feed": everything, "order_items": items(spark, []), "contractors": people})
    for n, wave in enumerate(WAVES):
        orders(spark, wave + wave[:1]).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
        run_online_features(spark, f"{scratch}/landing", w.dim_contractors, f"{scratch}/online", "parquet", buckets=3)
    named = w.stg_orders.select("contractor_id").distinct()
    expected = features.churn_features(w.dim_contractors.join(named, "contractor_id"), w.fct_orders, [DEFAULT_AS_OF])
    current = read_current_features(spark, f"{scratch}/online")
    assert [r[0] for r in _rows(current)] == ["C1", "C2", "C3"]
    assert _rows(current.select(*expected.columns)) == _rows(expected)
    # A batch that is repeated after its results were published.
    update_features(spark, f"{scratch}/online", orders(spark, WAVES[0]), w.dim_contractors, 2, DEFAULT_AS_OF, 3)
    assert _rows(read_current_features(spark, f"{scratch}/online").select(*expected.columns)) == _rows(expected)
