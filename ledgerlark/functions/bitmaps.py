"""Bitmaps of keys, to leave out rows before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the maps that spare rows a shuffle: 16 MB on each executor.
MAP_BITS = 2**27


def bitmap_of(frame: DataFrame, *keys: str) -> DataFrame:
    """(bucket, bits): a bitmap with the bits of all ``keys`` in ``frame`` set, for :func:`bit_is_set`.

    Its size is fixed, so it may be broadcast whatever the data. More keys only
    let more rows pass that an exact join has to sort out.
    """
    return (
        frame.selectExpr(f"pmod(xxhash64({', '.join(keys)}), {MAP_BITS}) as bit")
        .selectExpr("bit div 32768 as bucket", "bit % 32768 as position")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
    )


def bit_is_set(*keys: str) -> Column:
    """Join condition with a bitmap: true for every row whose keys are in it, and for few others."""
    bit = f"pmod(xxhash64({', '.join(keys)}), {MAP_BITS})"
    byte = f"cast(conv(hex(substring(bits, int({bit} % 32768 div 8) + 1, 1)), 16, 10) as int)"
    return F.expr(f"bucket = {bit} div 32768 and getbit({byte}, int({bit} % 8)) = 1")


def with_keys(frame: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``frame`` whose ``key`` is among ``keys``, which holds that column alone, each value once.

    Equals a left semi join, but shuffles few rows of ``frame`` besides those it returns.
    """
    passed = frame.join(F.broadcast(bitmap_of(keys, key)), bit_is_set(key)).select(*frame.columns)
    # An inner join: Spark would move a semi join before the bitmap's, and shuffle all rows.
    return passed.join(keys, key).select(*frame.columns)
