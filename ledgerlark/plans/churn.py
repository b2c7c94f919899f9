"""Churn feature jobs: feature tables, labels, the offline store, backfills,
the training set and model scoring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import features as fe
from ledgerlark.plans.sinks import append_feature_snapshots
from ledgerlark.plans.tables import NULL_PARTITION, StoredTable
from ledgerlark.plans.warehouse import Warehouse
from ledgerlark.session import new_run_folder
from ledgerlark.sources.raw import RawTables

# Weekly backfill range: every Friday in it gets a snapshot.
BACKFILL_FIRST = dt.date(2023, 1, 6)
BACKFILL_LAST = dt.date(2024, 6, 28)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


def snapshot_spine_view(spark: SparkSession, folder: str) -> DataFrame:
    return fe.snapshot_spine(_wh(spark, folder).dim_contractors)


def rfm_features_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return fe.rfm_features(w.dim_contractors, w.fct_orders)


def trend_features_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return fe.trend_features(w.dim_contractors, w.fct_orders)


def profile_features_view(spark: SparkSession, folder: str) -> DataFrame:
    return fe.profile_features(_wh(spark, folder).dim_contractors)


def regularity_features_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return fe.regularity_features(w.dim_contractors, w.fct_orders)


def churn_features_view(spark: SparkSession, folder: str, dates: Sequence[dt.date] = fe.DEFAULT_SNAPSHOTS) -> DataFrame:
    w = _wh(spark, folder)
    return fe.churn_features(w.dim_contractors, w.fct_orders, dates)


def churn_labels_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return fe.churn_labels(w.dim_contractors, w.fct_orders)


def conform_features_view(spark: SparkSession, folder: str) -> DataFrame:
    return fe.conform_features(churn_features_view(spark, folder))


def training_set_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return fe.churn_training_set(
        fe.churn_features(w.dim_contractors, w.fct_orders), fe.churn_labels(w.dim_contractors, w.fct_orders)
    )


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewed churn outcome with the latest feature row at or before its review date."""
    outcomes = RawTables(spark, folder).churn_outcomes
    return fe.point_in_time_join(outcomes, churn_features_view(spark, folder))


# ----------------------------------------------------------------- the store


def append_snapshots_in_two_writes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write the 2023 month ends, then 2023-12-31 through 2024-03-31, to one store.

    The overlapping date is replaced by the second write; the store then
    holds the features of all thirteen default dates.
    """
    w = _wh(spark, folder)
    store = store or new_run_folder(spark, "feature_store")
    first = [d for d in fe.DEFAULT_SNAPSHOTS if d <= dt.date(2023, 12, 31)]
    second = [d for d in fe.DEFAULT_SNAPSHOTS if d >= dt.date(2023, 12, 31)]
    append_feature_snapshots(spark, fe.churn_features(w.dim_contractors, w.fct_orders, first), store)
    stored = append_feature_snapshots(spark, fe.churn_features(w.dim_contractors, w.fct_orders, second), store)
    return stored.select(*fe.KEY_COLUMNS, *fe.FEATURE_COLUMNS)


def churn_feature_store_build(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    dates: Sequence[dt.date] = fe.DEFAULT_SNAPSHOTS,
) -> DataFrame:
    """Build, conform and store churn features for ``dates``; returns the conformed rows of this run.

    Rewriting a date already stored replaces it, so a rerun with the same
    dates leaves the store unchanged.
    """
    w = _wh(spark, folder)
    store = store or new_run_folder(spark, "feature_store")
    conformed = fe.conform_features(fe.churn_features(w.dim_contractors, w.fct_orders, dates))
    stored = append_feature_snapshots(spark, conformed, store)
    wanted = [d.isoformat() for d in dates]
    return stored.where(F.col("event_time").isin(wanted)).select(*conformed.columns)


def churn_feature_backfill(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    dates: Sequence[dt.date] | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Backfill one snapshot date per step, oldest first, skipping dates already stored.

    Each step computes the features of its date alone and commits it as that
    date's partition, so the job can stop after any step and a rerun resumes
    after the last stored date. ``stop_after`` ends the run after that many
    new dates, as an interrupted run would.
    """
    w = _wh(spark, folder)
    store = store or new_run_folder(spark, "feature_backfill")
    dates = sorted(set(dates or fe.weekly_dates(BACKFILL_FIRST, BACKFILL_LAST)))
    table = StoredTable(spark, store, partition_by="event_time")
    stored = stored_snapshot_dates(table)
    # The fact is reduced once to contractor-day rows shared by every step.
    days = fe.order_days(w.fct_orders).persist(StorageLevel.MEMORY_AND_DISK)
    dim = w.dim_contractors.persist(StorageLevel.MEMORY_AND_DISK)
    fct = w.fct_orders
    done = 0
    for day in dates:
        if day in stored:
            continue
        if stop_after is not None and done >= stop_after:
            break
        rows = fe.churn_features(dim, fct, [day], days=days)
        stored.add(day)
        notes = {"snapshots": sorted(map(str, stored))}
        if table.exists():
            table.replace_partitions(rows, [day], notes)
        else:
            table.replace(rows, notes)
        done += 1
    days.unpersist()
    dim.unpersist()
    return table.read().select(*fe.KEY_COLUMNS, *fe.FEATURE_COLUMNS)


def stored_snapshot_dates(table: StoredTable) -> set[dt.date]:
    """Snapshot dates a feature store holds, whichever job wrote them, and those stored without rows."""
    held = {folder.rpartition("event_time=")[2] for folder in table.folders()} - {NULL_PARTITION}
    return {dt.date.fromisoformat(day) for day in held | set(table.store.version.notes.get("snapshots", []))}
