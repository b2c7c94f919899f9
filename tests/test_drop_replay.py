"""The fact after every drop date, as stored by the replay."""

import json
from pathlib import Path

from helpers import contractors, items, loaded, orders
from pyspark.sql import functions as F
from ledgerlark.plans.warehouse import Warehouse, replay_drops

ORDERS = [
    ("O1", "C1", "2024-01-01 10:00:00", "pending", "5.00", 0),
    ("O2", "C1", "no date", "completed", "1.00", 0),
    ("O1", "C1", "2023-12-31 10:00:00", "completed", "5.00", 3),  # into another month
    ("O2", "C2", "2024-01-02 10:00:00", "completed", "1.00", 4),
    ("O3", "C1", "2024-01-05 10:00:00", "cancelled", "2.00", 4),
]
LINES = [
    ("I1", "O1", "P1", "1", "5.00", 0),
    ("I2", "O3", "P1", "1", "2.00", 1),  # before its order
    ("I1", "O2", "P1", "2", "5.00", 5),  # moves to another order
]


def _warehouse(spark, through):
    def until(df):
        return df.where(F.col("_loaded_at") <= F.lit(loaded(through)))

    return Warehouse(spark, feeds={
        "order_feed": until(orders(spark, ORDERS)), "order_items": until(items(spark, LINES)), "contractors": contractors(spark, []),
    })


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_drop_date_writes_only_the_orders_it_touches(spark, scratch):
    replay_drops(_warehouse(spark, 5), scratch)
    # O1 and O2 on the first day, O1, then O2 and O3, then both orders of the moved line.
    assert sum(spark.read.parquet(str(run)).count() for run in Path(scratch).glob("_run=*")) == 2 + 1 + 2 + 2
