"""Column-level building blocks: text parsing, exact rounding and dates.

Every function here returns a ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation and runs on the executors.
"""

from ledgerlark.functions.numbers import exact_ratio
from ledgerlark.functions.parse import (
    clean_lower,
    drop_date,
    iso_date,
    money,
    strict_int,
    timestamp_lenient,
    timestamp_strict,
    trim_spaces,
)

__all__ = [
    "clean_lower",
    "drop_date",
    "exact_ratio",
    "iso_date",
    "money",
    "strict_int",
    "timestamp_lenient",
    "timestamp_strict",
    "trim_spaces",
]
