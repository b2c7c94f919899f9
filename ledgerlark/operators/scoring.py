"""Churn model training and scoring with Spark ML.

Training rows are reviewed churn outcomes joined point-in-time to the feature
rows, so no feature sees data after its review date. The model is a
standardized logistic regression over the numeric features plus one-hot plan
and region; missing numeric values are imputed with the training median and
flagged. Training and scoring are distributed Spark ML stages; nothing but
the fitted coefficients passes through the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_FEATURES = [
    "plan_tier", "days_on_platform", "months_on_platform", "days_since_last_order", "orders_l30d",
    "orders_l60d", "orders_l90d", "orders_lifetime", "spend_l30d", "spend_l90d", "spend_lifetime",
    "avg_order_value_lifetime", "cancelled_orders_lifetime", "cancellation_rate_pct", "order_count_mom_delta",
    "spend_mom_delta", "avg_days_between_orders", "stddev_days_between_orders", "orders_l30d_share",
    "spend_l90d_share",
]
CATEGORICAL_FEATURES = ["plan_type", "region"]


def _prepared(df: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    missing = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES]
    # Null or blank categories share one level; one-hot levels need a non-empty name.
    cats = [
        F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("unknown")).otherwise(F.col(c)).alias(c)
        for c in CATEGORICAL_FEATURES
    ]
    keep = [c for c in df.columns if c not in NUMERIC_FEATURES + CATEGORICAL_FEATURES]
    return df.select(*keep, *cols, *missing, *cats)


def churn_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Imputer, one-hot encoders, assembler, scaler and logistic regression."""
    imputed = [f"{c}_imputed" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_onehot" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(
                inputCols=imputed + [f"{c}_missing" for c in NUMERIC_FEATURES] + encoded, outputCol="raw_features"
            ),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def train_churn_model(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on rows with a known label and a feature row.

    Most stages of the pipeline read the rows anew, so they are kept until it is fitted.
    """
    known = labelled.where(F.col("churned").isNotNull() & F.col("feature_time").isNotNull())
    rows = _prepared(known).withColumn("label", F.col("churned").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return churn_pipeline(reg_param).fit(rows)
    finally:
        rows.unpersist()


def latest_snapshots(features: DataFrame) -> DataFrame:
    """Each contractor's newest feature row (snapshots per contractor are few)."""
    newest = Window.partitionBy("record_id").orderBy(F.col("event_time").desc())
    return features.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def score_latest(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Churn probability for every contractor's latest snapshot."""
    scored = model.transform(_prepared(latest_snapshots(features)))
    return scored.select(
        "record_id",
        "event_time",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").alias("predicted_churn"),
    )
