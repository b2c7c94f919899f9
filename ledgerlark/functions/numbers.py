"""Exact rounding of ratios.

Averages, growth rates and shares are reported rounded half up (away from
zero). Rounding a floating-point or a six-place decimal quotient can land on
the wrong side of a half when counts are large, so these helpers divide whole
numbers (counts, or money in cents) and round in integer decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def exact_ratio(numerator: Column, denominator: Column, places: int, result_type: str = "double") -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Both arguments must hold whole numbers (counts, or money already scaled to
    cents). Null when the denominator is 0 or null.
    """
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    scale = F.lit(10**places).cast(WHOLE)
    twice_d = F.abs(d) * F.lit(2).cast(WHOLE)
    shifted = F.abs(n) * scale * F.lit(2).cast(WHOLE) + F.abs(d)
    quotient = ((shifted - shifted % twice_d) / twice_d).cast(WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (quotient != 0), -quotient).otherwise(quotient)
    value = signed.cast(f"decimal(38,{places})") / scale if places else signed
    return F.when(d != 0, value.cast(f"decimal(38,{places})").cast(result_type))


def cents(amount: Column) -> Column:
    """Money as a whole number of cents."""
    return (amount * 100).cast(WHOLE)
