"""Cleaning of the raw feeds.

Two cleaning paths exist side by side and deliberately differ in a few rules:

* the **ingest** path (``ingest_*``) lands the feeds in staging files. It reads
  one timestamp format, keeps unknown columns, leaves status flags null when
  the status is null, and keeps lines without a product;
* the **staging** path (``stg_*``) feeds the warehouse models. It reads
  several timestamp forms, keeps a fixed column list, never leaves a flag
  null, and drops lines without a product.

Both test ids for null *before* trimming, so an id of only spaces survives as
``''``; both keep exact duplicates and repeated ids (versions are resolved
later, in the marts). All work is row-local: no shuffle, filters and
projections only, so Catalyst fuses each path into one scan stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.parse import (
    clean_lower,
    iso_date,
    money,
    strict_int,
    timestamp_lenient,
    timestamp_strict,
    trim_spaces,
)

DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_STAGED_AT = dt.datetime(2024, 7, 1, 6, 30, 0, tzinfo=dt.timezone.utc)

# Order statuses and the flag each one sets.
STATUSES = ("completed", "cancelled", "pending")
# Plan tiers by cleaned plan name; anything else, null included, is tier 0.
PLAN_TIERS = {"starter": 1, "professional": 2, "enterprise": 3}


def plan_tier(plan_type: Column) -> Column:
    """Plan tier of a cleaned plan name: 1 starter, 2 professional, 3 enterprise, else 0."""
    tier = F.lit(0)
    for name, value in reversed(PLAN_TIERS.items()):
        tier = F.when(plan_type == name, F.lit(value)).otherwise(tier)
    return tier.cast("int")


def staged_at_literal(now: dt.datetime | None) -> Column:
    return F.lit(now or DEFAULT_STAGED_AT).cast("timestamp")


def _order_keep(df: DataFrame) -> Column:
    total = money("total_amount")
    return (
        F.col("order_id").isNotNull()
        & F.col("contractor_id").isNotNull()
        & total.isNotNull()
        & (total >= 0)
    )


# ---------------------------------------------------------------- ingest path


def ingest_orders(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Ingest-path cleaning of raw order headers.

    Keeps rows with an order id, a contractor id and a total that is a decimal
    number of 0 or more after rounding to cents. Reads ``created_at`` only as
    ``yyyy-MM-dd HH:mm:ss`` UTC; flags are null when the status is null.
    Columns the feed adds beyond the declared ones pass through.
    """
    status = clean_lower("status")
    created_at = timestamp_strict("created_at")
    declared = ["order_id", "contractor_id", "created_at", "status", "total_amount", "po_number", "source_file", "_loaded_at"]
    extra = [c for c in raw.columns if c not in declared and c != "_staged_at"]
    cleaned = raw.where(_order_keep(raw)).select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("contractor_id").alias("contractor_id"),
        created_at.alias("created_at"),
        status.alias("status"),
        money("total_amount").alias("total_amount"),
        F.col("po_number"),
        F.col("source_file"),
        F.col("_loaded_at"),
        *[F.col(c) for c in extra],
    )
    return cleaned.select(
        *declared,
        F.to_date("created_at").alias("created_date"),
        F.trunc(F.to_date("created_at"), "month").alias("created_month"),
        *[(F.col("status") == s).alias(f"is_{s}") for s in STATUSES],
        *extra,
        staged_at_literal(now).alias("_staged_at"),
    )


def ingest_contractors(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Ingest-path cleaning of raw contractors: id and name required, text
    normalized, sign-up date parsed, plan tier added."""
    plan = clean_lower("plan_type")
    return raw.where(F.col("contractor_id").isNotNull() & F.col("name").isNotNull()).select(
        trim_spaces("contractor_id").alias("contractor_id"),
        trim_spaces("name").alias("name"),
        clean_lower("region").alias("region"),
        plan.alias("plan_type"),
        iso_date("created_at").alias("created_at"),
        F.col("source_file"),
        F.col("_loaded_at"),
        plan_tier(plan).alias("plan_tier"),
        staged_at_literal(now).alias("_staged_at"),
    )


def _line_columns() -> list[Column]:
    quantity = strict_int("quantity")
    price = money("unit_price")
    return [
        trim_spaces("item_id").alias("item_id"),
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("product_id").alias("product_id"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).try_cast("decimal(18,2)").alias("line_amount"),
        F.col("source_file"),
        F.col("_loaded_at"),
    ]


def _line_keep(require_product: bool) -> Column:
    keep = (
        F.col("item_id").isNotNull()
        & F.col("order_id").isNotNull()
        & (strict_int("quantity") > 0)
        & (money("unit_price") > 0)
    )
    if require_product:
        keep = keep & F.col("product_id").isNotNull()
    return keep


def ingest_order_items(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Ingest-path cleaning of raw order lines: ids required, quantity and price
    above 0 after parsing (price rounded to cents first), line amount added.
    Lines without a product are kept."""
    return raw.where(_line_keep(require_product=False)).select(
        *_line_columns(), staged_at_literal(now).alias("_staged_at")
    )


# --------------------------------------------------------------- staging path


def stg_orders(raw: DataFrame) -> DataFrame:
    """Staging-path cleaning of raw order headers.

    Same row filter as the ingest path. ``created_at`` accepts a date, or a
    date and time split by a space or ``T``, optionally ending in ``Z``.
    Flags are false when the status is null. ``po_number`` is not kept.
    """
    status = clean_lower("status")
    created_at = timestamp_lenient("created_at")
    return raw.where(_order_keep(raw)).select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("contractor_id").alias("contractor_id"),
        created_at.alias("created_at"),
        F.to_date(created_at).alias("created_date"),
        F.trunc(F.to_date(created_at), "month").alias("created_month"),
        status.alias("status"),
        money("total_amount").alias("total_amount"),
        *[F.coalesce(status == s, F.lit(False)).alias(f"is_{s}") for s in STATUSES],
        F.col("source_file"),
        F.col("_loaded_at"),
    )


def stg_contractors(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Staging-path cleaning of raw contractors, with tenure in days to ``as_of``."""
    plan = clean_lower("plan_type")
    created = iso_date("created_at")
    return raw.where(F.col("contractor_id").isNotNull() & F.col("name").isNotNull()).select(
        trim_spaces("contractor_id").alias("contractor_id"),
        trim_spaces("name").alias("contractor_name"),
        clean_lower("region").alias("region"),
        plan.alias("plan_type"),
        created.alias("created_date"),
        F.datediff(F.lit(as_of), created).cast("int").alias("days_on_platform"),
        plan_tier(plan).alias("plan_tier"),
        F.col("source_file"),
        F.col("_loaded_at"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Staging-path cleaning of raw order lines: as the ingest path, and lines
    without a product are dropped."""
    return raw.where(_line_keep(require_product=True)).select(*_line_columns())


# ------------------------------------------------------------------ auditing


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw order rows that staging cleaning drops, each with the first rule that dropped it.

    Rules in order: ``null_order_id``, ``null_contractor_id``, ``bad_total``
    (null or not a decimal number), ``negative_total`` (below 0 after rounding
    to cents). Raw values are returned untrimmed.
    """
    total = money("total_amount")
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("contractor_id").isNull(), "null_contractor_id")
        .when(total.isNull(), "bad_total")
        .when(total < 0, "negative_total")
    )
    return (
        raw.select("order_id", "contractor_id", "total_amount", "source_file", "_loaded_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_path_divergence(raw: DataFrame) -> DataFrame:
    """Kept raw order rows whose ingest and staging cleanings disagree.

    Both paths keep the same rows, so each row's two results are computed side
    by side in one projection (no join). ``difference`` is ``created_at``,
    ``flags`` or ``both``; the flags differ exactly when the status is null.
    """
    status = clean_lower("status")
    ingest_ts = timestamp_strict("created_at")
    staging_ts = timestamp_lenient("created_at")
    flags_differ = F.lit(False)
    for s in STATUSES:
        ingest_flag = status == s
        staging_flag = F.coalesce(status == s, F.lit(False))
        flags_differ = flags_differ | ~ingest_flag.eqNullSafe(staging_flag)
    ts_differ = ~ingest_ts.eqNullSafe(staging_ts)
    return (
        raw.where(_order_keep(raw))
        .select(
            trim_spaces("order_id").alias("order_id"),
            F.col("source_file"),
            ingest_ts.alias("created_at_ingest"),
            staging_ts.alias("created_at_staging"),
            status.alias("status"),
            F.when(ts_differ & flags_differ, "both")
            .when(ts_differ, "created_at")
            .when(flags_differ, "flags")
            .alias("difference"),
        )
        .where(F.col("difference").isNotNull())
    )
