"""Cleaning paths: kept rows, derived columns, rejects and path divergence."""

import datetime as dt
from decimal import Decimal

from helpers import contractors, items, orders

from ledgerlark.operators import cleaning


def _dirty_orders(spark):
    # Made up for the test: deliberately malformed ids, times, statuses and totals.
    return orders(spark, [
        ("O1", "C1", "2024-01-05 10:00:00", " Completed ", "100.00"),
        ("  ", "C1", "2024-01-05T10:00:00Z", "pending", "0"),
        (None, "C1", "2024-01-05 10:00:00", "completed", "5.00"),
        ("O3", None, "2024-01-05 10:00:00", "completed", "5.00"),
        ("O4", "C2", "2024-01-05", None, "-0.004"),
        ("O5", "C2", "2024-01-05 10:00:00", "refunded", "-0.01"),
        ("O6", "C2", "06/15/2024 10:00", "COMPLETED", "x"),
        ("O7", "C2", None, "completed", None),
        ("O8", "C3", "2024-02-30 10:00:00", "cancelled", "$5.00"),
    ])


def test_stg_orders_rules(spark):
    rows = {r["order_id"]: r for r in cleaning.stg_orders(_dirty_orders(spark)).collect()}
    assert set(rows) == {"O1", "", "O4"}
    assert rows["O1"]["status"] == "completed" and rows["O1"]["is_completed"]
    assert rows[""]["created_at"] == dt.datetime(2024, 1, 5, 10, 0)
    assert rows["O4"]["total_amount"] == Decimal("0.00")
    assert rows["O4"]["status"] is None and rows["O4"]["is_completed"] is False
    assert rows["O4"]["created_month"] == dt.date(2024, 1, 1)


def test_ingest_orders_differs_from_staging(spark):
    rows = {r["order_id"]: r for r in cleaning.ingest_orders(_dirty_orders(spark)).collect()}
    assert rows[""]["created_at"] is None
    assert rows["O4"]["is_completed"] is None
    assert rows["O4"]["created_at"] is None
    diff = {r["order_id"]: r["difference"] for r in cleaning.cleaning_path_divergence(_dirty_orders(spark)).collect()}
    assert diff == {"": "created_at", "O4": "both"}


def test_rejects_partition_the_feed(spark):
    raw = _dirty_orders(spark)
    rejects = {r["order_id"] if r["order_id"] is not None else "null": r["reason"] for r in cleaning.staging_rejects(raw).collect()}
    assert rejects == {
        "null": "null_order_id", "O3": "null_contractor_id", "O5": "negative_total",
        "O6": "bad_total", "O7": "bad_total", "O8": "bad_total",
    }
    assert len(rejects) + cleaning.stg_orders(raw).count() == raw.count()


def test_order_lines(spark):
    raw = items(spark, [
        ("I1", "O1", "P1", "2", "0.005"),
        ("I2", "O1", "P1", "2", "0.004"),
        ("I3", "O1", None, "1", "10.00"),
        ("I4", "O1", "P1", "2.7", "1.00"),
        ("I5", "O1", "P1", "0", "1.00"),
        ("I6", "O1", "P1", " 3 ", "1.2345"),
        (None, "O1", "P1", "1", "1.00"),
    ])
    staged = {r["item_id"]: r for r in cleaning.stg_order_items(raw).collect()}
    assert set(staged) == {"I1", "I6"}
    assert staged["I1"]["line_amount"] == Decimal("0.02")
    assert staged["I6"]["unit_price"] == Decimal("1.23") and staged["I6"]["line_amount"] == Decimal("3.69")
    ingested = {r["item_id"] for r in cleaning.ingest_order_items(raw).collect()}
    assert ingested == {"I1", "I3", "I6"}


def test_contractors(spark):
    raw = contractors(spark, [
        (" C1 ", " Bright Co ", "\tMidwest", " Enterprise ", "2023-02-30"),
        ("C2", None, "West", "starter", "2023-01-01"),
        ("C3", "Shop", None, "premium", "2023/01/31"),
        ("C4", "Shop 4", "WEST", None, "2024-07-10"),
    ])
    staged = {r["contractor_id"]: r for r in cleaning.stg_contractors(raw).collect()}
    assert set(staged) == {"C1", "C3", "C4"}
    assert staged["C1"]["region"] == "\tmidwest" and staged["C1"]["plan_tier"] == 3
    assert staged["C1"]["created_date"] is None and staged["C1"]["days_on_platform"] is None
    assert staged["C3"]["plan_tier"] == 0 and staged["C4"]["plan_tier"] == 0
    assert staged["C4"]["days_on_platform"] == -10
    ingested = {r["contractor_id"]: r for r in cleaning.ingest_contractors(raw).collect()}
    assert ingested["C1"]["name"] == "Bright Co"
