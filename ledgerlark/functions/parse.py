"""Parsing of the raw feeds' text columns.

Raw feeds carry every value as a nullable string. These helpers turn that text
into typed values under fixed rules, and return null for anything that does
not follow them, so a bad value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: a dollar sign would also match before a final line break.
# A decimal number: optional sign, digits, then optionally a point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Calendar date, yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The one timestamp form the ingest job reads: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Forms the staging models read: a date, or a date and time split by a space
# or a T, each optionally followed by Z.
LENIENT_TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2}:[0-9]{2}))?Z?\z"
# Drop paths look like raw/<feed>/dt=YYYY-MM-DD/<file>.csv.
DROP_DATE_TEXT = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020); tabs and other whitespace stay."""
    return F.trim(_col(c))


def clean_lower(c: Column | str) -> Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(trim_spaces(c))


def money(c: Column | str) -> Column:
    """Trimmed decimal text as decimal(18,2), rounded half up; else null."""
    text = trim_spaces(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY_TYPE))


def strict_int(c: Column | str) -> Column:
    """Trimmed integer text as a 32-bit int; '2.7', '1.0' and 'ten' give null."""
    text = trim_spaces(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def iso_date(c: Column | str) -> Column:
    """Trimmed yyyy-MM-dd text as a date when it names a real day; else null."""
    text = trim_spaces(c)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _utc_timestamp(day: Column, clock: Column) -> Column:
    # The explicit offset makes the result independent of the session time zone.
    return F.try_to_timestamp(
        F.concat_ws(" ", day, clock, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")
    )


def timestamp_strict(c: Column | str) -> Column:
    """Trimmed text read only as yyyy-MM-dd HH:mm:ss in UTC; any other form gives null."""
    text = trim_spaces(c)
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        _utc_timestamp(F.substring(text, 1, 10), F.substring(text, 12, 8)),
    )


def timestamp_lenient(c: Column | str) -> Column:
    """Trimmed text as a UTC timestamp when it is a date, a date and time split by
    a space or a T, each optionally ending in Z; else null."""
    text = trim_spaces(c)
    day = F.regexp_extract(text, LENIENT_TIMESTAMP_TEXT, 1)
    clock = F.regexp_extract(text, LENIENT_TIMESTAMP_TEXT, 3)
    return F.when(
        text.rlike(LENIENT_TIMESTAMP_TEXT),
        _utc_timestamp(day, F.when(clock == "", F.lit("00:00:00")).otherwise(clock)),
    )


def drop_date(source_file: Column | str) -> Column:
    """The dt= date of a drop path, as a date; null when the path has none."""
    text = F.regexp_extract(_col(source_file), DROP_DATE_TEXT, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
