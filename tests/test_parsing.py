"""Parsing of raw text: money, integers, dates, timestamps and trimming."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlark.functions import parse
from ledgerlark.functions.numbers import exact_ratio
from ledgerlark.functions.parse import (
    drop_date,
    iso_date,
    money,
    strict_int,
    timestamp_lenient,
    timestamp_strict,
    trim_spaces,
)


def _one(spark, value, fn, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(fn(F.col("v")).alias("r")).first()["r"]


def test_money_rounds_half_up_before_any_test(spark):
    assert _one(spark, "0.004", money) == Decimal("0.00")
    assert _one(spark, "0.005", money) == Decimal("0.01")
    assert _one(spark, "-0.005", money) == Decimal("-0.01")
    assert _one(spark, " 12.5 ", money) == Decimal("12.50")
    assert _one(spark, "1023", money) == Decimal("1023.00")


def test_money_rejects_text_that_is_not_a_decimal(spark):
    # Made up for the test: malformed money text as it arrives in raw feeds.
    for bad in ["x", "N/A", "12,50", "$126.06", "1e3", "", "\t1.00", None]:
        assert _one(spark, bad, money) is None, bad


def test_strict_int(spark):
    assert _one(spark, " 7 ", strict_int) == 7
    assert _one(spark, "-1", strict_int) == -1
    for bad in ["2.7", "1.0", "ten", "\t3", "99999999999", None]:
        assert _one(spark, bad, strict_int) is None, bad


def test_trim_keeps_tabs(spark):
    assert _one(spark, "  a\t ", trim_spaces) == "a\t"


def test_iso_date_needs_a_real_day(spark):
    assert _one(spark, "2023-05-07", iso_date) == dt.date(2023, 5, 7)
    for bad in ["2023/05/07", "n/a", "", "2023-02-30", "0000-00-00", "2023-5-7"]:
        assert _one(spark, bad, iso_date) is None, bad


def test_timestamp_forms(spark):
    utc = dt.datetime(2023, 1, 2, 12, 47, 29)
    assert _one(spark, "2023-01-02 12:47:29", timestamp_strict) == utc
    assert _one(spark, "2023-01-02T12:47:29", timestamp_strict) is None
    assert _one(spark, "2023-01-02T12:47:29Z", timestamp_lenient) == utc
    assert _one(spark, "2023-01-02T12:47:29", timestamp_lenient) == utc
    assert _one(spark, "2023-01-02", timestamp_lenient) == dt.datetime(2023, 1, 2)
    for bad in ["06/15/2024 10:00", "yesterday", "2024-13-45 25:00:00", "0000-00-00 00:00:00", ""]:
        assert _one(spark, bad, timestamp_lenient) is None, bad
        assert _one(spark, bad, timestamp_strict) is None, bad


def test_drop_date(spark):
    assert _one(spark, "raw/orders/dt=2023-10-01/orders-00.csv", drop_date) == dt.date(2023, 10, 1)
    assert _one(spark, "somewhere/else.csv", drop_date) is None


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (2, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.01, 0.67, None]


def test_exact_ratio_is_exact_for_large_counts(spark):
    # 0.5 cents short of a half: floating division of these values rounds the wrong way.
    n, d = 200_000_000_005 * 10 - 1, 2_000_000_000 * 10
    got = spark.createDataFrame([(n, d)], "n long, d long").select(exact_ratio(F.col("n"), F.col("d"), 2)).first()[0]
    assert got == 100.0


def test_a_final_line_break_is_not_part_of_a_number_or_date(spark):
    for pattern, text in ((parse.DECIMAL_TEXT, "12.50"), (parse.INTEGER_TEXT, "12"), (parse.DATE_TEXT, "2024-01-02")):
        row = spark.range(1).select(F.lit(text).rlike(pattern), F.lit(text + "\n").rlike(pattern)).first()
        assert tuple(row) == (True, False)
