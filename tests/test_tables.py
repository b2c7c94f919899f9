"""Stored tables: atomic replace, upsert laws, feature-store merges and exactly-once ingest."""

import datetime as dt

import pytest
from helpers import completed, contractors, items, orders
from pyspark.sql import functions as F

from ledgerlark.plans import sinks
from ledgerlark.plans.staging import read_staged, staging_ingest
from ledgerlark.sources.raw import read_raw_feed


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_publish_replaces_schema_and_rows(spark, scratch):
    old = spark.createDataFrame([(1, "a")], "id int, extra string")
    new = spark.createDataFrame([(2,), (3,)], "id int")
    sinks.publish_table(spark, old, scratch)
    back = sinks.publish_table(spark, new, scratch)
    assert back.columns == ["id"] and _rows(back, "id") == [(2,), (3,)]
    assert _rows(sinks.publish_table(spark, new, scratch), "id") == [(2,), (3,)]


def test_feature_store_replaces_dates_and_merges_columns(spark, scratch):
    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    first = spark.createDataFrame([("C1", d1, 1), ("C2", d1, 1)], "record_id string, event_time date, a int")
    second = spark.createDataFrame([("C1", d1, 5, "x"), ("C1", d2, 6, "y")], "record_id string, event_time date, a int, b string")
    sinks.append_feature_snapshots(spark, first, scratch)
    back = sinks.append_feature_snapshots(spark, second, scratch)
    assert _rows(back, "record_id", "event_time", "a", "b") == [("C1", d1, 5, "x"), ("C1", d2, 6, "y")]
    third = spark.createDataFrame([("C9", dt.date(2024, 3, 31), 7)], "record_id string, event_time date, a int")
    back = sinks.append_feature_snapshots(spark, third, scratch)
    assert ("C9", dt.date(2024, 3, 31), 7, None) in _rows(back, "record_id", "event_time", "a", "b")


def test_write_staging_appends(spark, scratch):
    df = spark.createDataFrame([("O1", dt.date(2024, 1, 1)), ("O2", None)], "order_id string, created_month date")
    sinks.write_staging(spark, df, scratch, "orders")
    back = sinks.write_staging(spark, df, scratch, "orders")
    assert _rows(back, "order_id", "created_month") == sorted([("O1", dt.date(2024, 1, 1)), ("O2", None)] * 2, key=str)


def test_stamp_load_time_replaces_column(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "id int, _staged_at timestamp")
    out = sinks.stamp_load_time(df)
    assert out.columns == ["id", "_staged_at"] and out.first()["_staged_at"] == dt.datetime(2024, 7, 1, 6, 30)


def _raw_feeds(spark, day_limit=None):
    o = orders(spark, [("O1", "C1", "2024-01-01 10:00:00", "completed", "1.00", 0), ("O2", "C1", "bad", "pending", "2.00", 1), ("O3", None, "2024-01-01 10:00:00", "completed", "1.00", 1)])
    i = items(spark, [("I1", "O1", "P1", "1", "1.00", 0), ("I2", "O2", None, "1", "2.00", 1)])
    c = contractors(spark, [("C1", "Shop", "West", "starter", "2023-01-01", 0)])
    feeds = {"order_feed": o, "order_items": i, "contractors": c}
    if day_limit is not None:
        feeds = {k: v.where(F.col("_loaded_at") < F.lit(dt.datetime(2024, 1, 2 + day_limit, tzinfo=dt.timezone.utc))) for k, v in feeds.items()}
    return feeds


def test_ingest_commits_drops_once(spark, scratch):
    first = {r["feed"]: (r["rows_read"], r["rows_written"]) for r in staging_ingest(spark, _raw_feeds(spark, 1), scratch).collect()}
    assert first == {"orders": (1, 1), "contractors": (1, 1), "order_items": (1, 1)}
    second = {r["feed"]: (r["rows_read"], r["rows_written"]) for r in staging_ingest(spark, _raw_feeds(spark), scratch).collect()}
    assert second == {"orders": (2, 1), "contractors": (0, 0), "order_items": (1, 1)}
    third = {r["feed"]: (r["rows_read"], r["rows_written"]) for r in staging_ingest(spark, _raw_feeds(spark), scratch).collect()}
    assert third == {"orders": (0, 0), "contractors": (0, 0), "order_items": (0, 0)}
    assert read_staged(spark, scratch, "orders").count() == 2


def test_ingest_restart_after_crash(spark, scratch):
    with pytest.raises(RuntimeError):
        staging_ingest(spark, _raw_feeds(spark), scratch, fail_before_commit=True)
    staging_ingest(spark, _raw_feeds(spark), scratch)
    assert read_staged(spark, scratch, "orders").count() == 2
    assert read_staged(spark, scratch, "order_items").count() == 2


def test_missing_feed_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_raw_feed(spark, f"{scratch}/nothing.parquet", "order_feed")


def _late_feeds(spark):
    o, i, c = completed(spark, [("O1", "C1", "2024-01-01", "pending"), ("O2", "C2", "2024-01-01", "completed")])
    resent = orders(spark, [("O1", "C1", "2024-02-01 10:00:00", "completed", "100.00", 5)])
    return {"order_feed": o.unionByName(resent), "order_items": i, "contractors": c}


def test_csv_drops_read_with_declared_schema(spark, scratch):
    import os

    from ledgerlark.sources.raw import read_raw_feed

    folder = os.path.join(scratch, "raw", "order_items", "dt=2024-01-02")
    os.makedirs(folder)
    with open(os.path.join(folder, "order_items-00.csv"), "w") as handle:
        handle.write("item_id,order_id,product_id,quantity,unit_price\nI1, O1 ,P1,2.7,\nI2,O1,,3,1.005\n")
    rows = read_raw_feed(spark, os.path.join(scratch, "raw", "order_items"), "order_items").collect()
    by_id = {r["item_id"]: r for r in rows}
    assert by_id["I1"]["order_id"] == " O1 " and by_id["I1"]["quantity"] == "2.7"
    assert by_id["I2"]["source_file"] == "raw/order_items/dt=2024-01-02/order_items-00.csv"
    assert by_id["I2"]["_loaded_at"] is not None


def test_drops_with_changing_headers_merge_by_name(spark, scratch):
    import os

    from ledgerlark.plans.staging import raw_schema_crawl
    from ledgerlark.sources.raw import read_drops_by_name

    paths = []
    for day, text in [
        ("2023-09-30", "order_id,contractor_id,total_amount\nO1,C1,10.00\n"),
        ("2023-10-01", "order_id,contractor_id,total_amount,po_number\nO2,C1,x,PO-1\n"),
    ]:
        folder = os.path.join(scratch, "raw", "orders", f"dt={day}")
        os.makedirs(folder)
        with open(os.path.join(folder, "orders-00.csv"), "w") as handle:
            handle.write(text)
        paths.append(folder)
    merged = read_drops_by_name(spark, paths)
    assert merged.columns == ["order_id", "contractor_id", "total_amount", "po_number", "source_file", "_loaded_at"]
    rows = {r["order_id"]: r["po_number"] for r in merged.collect()}
    assert rows == {"O1": None, "O2": "PO-1"}
    crawl = {r["column_name"]: r for r in raw_schema_crawl({"order_feed": merged}).collect()}
    assert crawl["po_number"]["present_drops"] == 1 and str(crawl["po_number"]["first_drop"]) == "2023-10-01"
    assert crawl["total_amount"]["inferred_type"] == "string" and crawl["order_id"]["inferred_type"] == "string"


def test_materialize_as_view_or_table(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    assert sinks.materialize(spark, df, "ledgerlark_view_test", "view").count() == 2
    assert spark.table("ledgerlark_view_test").count() == 2
    assert _rows(sinks.materialize(spark, df, scratch, "table"), "id") == [(1,), (2,)]
    with pytest.raises(ValueError):
        sinks.materialize(spark, df, scratch, "cube")
