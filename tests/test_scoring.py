"""Training of the churn model."""

from pyspark.sql import functions as F

from ledgerlark.operators import scoring


def test_training_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(n):
        computed.add(1)
        return float(n % 5)

    numbers = [(F.col("id") % n).cast("double").alias(c) for n, c in enumerate(scoring.NUMERIC_FEATURES[1:], 2)]
    labelled = spark.range(60).select(
        F.expr("date'2024-01-31'").alias("feature_time"),
        (F.col("id") % 2).cast("int").alias("churned"),
        counted.asNondeterministic()("id").alias("plan_tier"),
        *numbers,
        F.lit("pro").alias("plan_type"),
        F.lit("north").alias("region"),
    )
    model = scoring.train_churn_model(labelled)
    assert computed.value == 60
    assert model.stages[-1].coefficients.size > len(scoring.NUMERIC_FEATURES)
