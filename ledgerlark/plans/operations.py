"""Operational jobs: job-health alarms and churn model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.operators import alarms, reliability, scoring
from ledgerlark.operators.features import point_in_time_join
from ledgerlark.plans.churn import churn_features_view
from ledgerlark.session import new_run_folder, use_utc
from ledgerlark.sources.raw import RawTables


def failure_alarm_report(spark: SparkSession, folder: str) -> DataFrame:
    return alarms.failure_alarm(RawTables(spark, folder).job_log)


def duration_alarm_report(spark: SparkSession, folder: str) -> DataFrame:
    return alarms.duration_alarm(RawTables(spark, folder).job_metrics)


def job_reliability_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(use_utc(spark), folder)
    return reliability.job_reliability(raw.job_log, raw.job_metrics)


def churn_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on reviewed outcomes joined point-in-time to features; score each contractor's latest snapshot.

    The features are computed once and stored, since training and scoring both read them.
    """
    store = new_run_folder(spark, "churn_scoring") + "/features"
    churn_features_view(spark, folder).write.parquet(store)
    features = spark.read.parquet(store)
    model = scoring.train_churn_model(point_in_time_join(RawTables(spark, folder).churn_outcomes, features))
    return scoring.score_latest(model, features)
