"""CSV drops whose columns appear, vanish or change places. All rows are made up for the tests."""

import datetime as dt
import os

from ledgerlark.plans.staging import load_new_drops, read_staged
from ledgerlark.sources.raw import read_raw_feed
from ledgerlark.streaming.fact import read_fact, run_fact_streams
from ledgerlark.streaming.ingest import ingest_until_caught_up

DROPS = {
    "2024-01-01": 'order_id,contractor_id,created_at,status,total_amount\nO1,C1,2024-01-01 10:00:00,completed, 1.00\nO1,C1,2024-01-01 10:00:00,completed, 1.00\n',
    "2024-01-02": 'po_number,order_id,contractor_id,created_at,status,total_amount\n"a ""b"",\r\nc",O2,C1,2024-01-02 10:00:00,"",2.00\n,O3,C2,2024-01-02 10:00:00,,3.00\n',
    "2024-01-03": "﻿total_amount,status,created_at,contractor_id,order_id\n4.00,pending,2024-01-03 10:00:00,C1,O4\n",
    "2024-01-04": "",
}
FEED = "order_id contractor_id created_at status total_amount po_number".split()
EXPECTED = [
    ("O1", "C1", "2024-01-01 10:00:00", "completed", " 1.00", None),
    ("O1", "C1", "2024-01-01 10:00:00", "completed", " 1.00", None),
    ("O2", "C1", "2024-01-02 10:00:00", "", "2.00", 'a "b",\r\nc'),
    ("O3", "C2", "2024-01-02 10:00:00", None, "3.00", None),
    ("O4", "C1", "2024-01-03 10:00:00", "pending", "4.00", None),
]


def land(folder, days):
    for day in days:
        os.makedirs(f"{folder}/raw/orders/dt={day}")
        with open(f"{folder}/raw/orders/dt={day}/orders-00.csv", "w", encoding="utf-8", newline="") as file:
            file.write(DROPS[day])


def values(df):
    return sorted((tuple(row[c] for c in FEED) for row in df.collect()), key=str)


def test_load_times_come_from_the_list_of_arrivals(spark, scratch):
    land(scratch, ["2024-01-01"])
    time = dt.datetime(2024, 1, 1, 6, 30, 0, 123456)
    arrivals = spark.createDataFrame([("raw/orders/dt=2024-01-01/orders-00.csv", time)], "source_file string, _loaded_at timestamp")
    loaded = load_new_drops(spark, scratch, f"{scratch}/store", "orders", arrivals)
    assert {(r.source_file, r._loaded_at) for r in loaded.collect()} == {tuple(arrivals.first())}


def test_raw_feed_and_streams_take_columns_by_name(spark, scratch):
    land(scratch, DROPS)
    assert values(read_raw_feed(spark, f"{scratch}/raw/orders", "order_feed")) == EXPECTED
    for _ in range(2):
        ingest_until_caught_up(spark, f"{scratch}/raw/orders", "order_feed", f"{scratch}/staging", f"{scratch}/cp", max_files_per_trigger=2)
    staged = read_staged(spark, f"{scratch}/staging", "orders").collect()
    assert sorted((r.order_id, str(r.total_amount)) for r in staged) == [("O1", "1.00"), ("O1", "1.00"), ("O2", "2.00"), ("O3", "3.00"), ("O4", "4.00")]
    os.makedirs(f"{scratch}/raw/items")
    landings = {"order_feed": f"{scratch}/raw/orders", "order_items": f"{scratch}/raw/items"}
    run_fact_streams(spark, landings, f"{scratch}/fact", max_files_per_trigger=1)
    assert sorted((r.order_id, r.contractor_id) for r in read_fact(spark, f"{scratch}/fact").collect()) == [
        ("O1", "C1"), ("O2", "C1"), ("O3", "C2"), ("O4", "C1"),
    ]
