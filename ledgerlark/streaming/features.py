"""Online feature view: the newest feature row per contractor.

Feature rows stream in, possibly out of order and repeated. A streaming
aggregate keeps, per ``record_id``, the row with the greatest
``event_time`` seen (``max_by``), so an older row arriving later never wins.
In update mode each micro-batch emits only the contractors whose newest row
changed, and ``foreachBatch`` upserts them into the online table, which is
split into hash buckets of ``record_id`` so an upsert rewrites only the
buckets it touches. Rows older than the stored one are ignored, also when the
stream starts again with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.plans.sinks import upsert
from ledgerlark.plans.tables import StoredTable

BUCKET = "_bucket"


def newest_per_record(features: DataFrame) -> DataFrame:
    """Newest feature row per ``record_id`` (batch or streaming input)."""
    others = [c for c in features.columns if c != "record_id"]
    newest = features.groupBy("record_id").agg(F.max_by(F.struct(*others), F.col("event_time")).alias("row"))
    return newest.select("record_id", *[F.col(f"row.{c}").alias(c) for c in others])


def start_latest_features_stream(
    spark: SparkSession,
    source: str,
    schema,
    online: str,
    checkpoint: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream feature files from ``source`` into the online table at ``online``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = newest_per_record(reader.parquet(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = StoredTable(spark, online, partition_by=BUCKET)
        if stored.exists():
            known = stored.read().select("record_id", F.col("event_time").alias("_known"))
            batch = batch.join(known, "record_id", "left").where("_known is null or event_time >= _known").drop("_known")
        rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int"))
        upsert(spark, online, rows, "record_id", BUCKET)

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_online_features(spark: SparkSession, online: str) -> DataFrame:
    """The online table without its bucket column."""
    return StoredTable(spark, online, partition_by=BUCKET).read().drop(BUCKET)
