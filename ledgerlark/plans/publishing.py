"""Write, test, then publish: an order fact that fails a blocking test never reaches readers.

A candidate is written where no reader looks yet and tested as stored. The same
version of the store then holds its findings, its report and, only if it passed,
the candidate as the published fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import marts, quality
from ledgerlark.plans.tables import Store, StoredTable
from ledgerlark.plans.warehouse import FACT_PARTITION, Warehouse

FACT, FINDINGS, REPORT = "fct_orders", "fact_findings", "fact_report"


def fact_findings(fct: DataFrame, dim: DataFrame, now: dt.datetime = quality.DEFAULT_CHECK_TIME) -> DataFrame:
    """(failing_key, test_name) of everything that keeps a fact from being published."""
    no_status = fct.where("status is null").select(
        F.col("order_id").alias("failing_key"), F.lit("null_status").alias("test_name")
    )
    return quality.fct_order_errors(fct, dim, now).unionByName(no_status)


def fact_report(fct: DataFrame, findings: DataFrame) -> DataFrame:
    """(test_name, severity, failures, status) of the failed tests and of both warnings."""
    failed = findings.groupBy("test_name").agg(F.count("*").alias("failures"))
    rows = failed.select("test_name", F.lit("error").alias("severity"), "failures")
    for name, suspicious in (
        ("amount_discrepancy", quality.warn_amount_discrepancy(fct)),
        ("volume_spike", quality.warn_volume_spike(fct)),
    ):
        found = suspicious.agg(F.count("*").alias("failures"))
        rows = rows.unionByName(found.select(F.lit(name).alias("test_name"), F.lit("warn").alias("severity"), "failures"))
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "error", "fail").otherwise("warn")
    return rows.withColumn("status", status)


def content_id(df: DataFrame) -> str:
    """Names a table by its rows, in whatever order they are stored."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    rows, hashes = df.agg(F.count("*"), total).first()
    return f"{rows}-{hashes or 0}"


def offer_fact(
    spark: SparkSession,
    root: str,
    candidate: DataFrame,
    dim: DataFrame,
    now: dt.datetime = quality.DEFAULT_CHECK_TIME,
) -> bool:
    """Publish ``candidate`` as the order fact if no blocking test fails; tells whether it was.

    A refused candidate leaves the published fact as it was. Either way its
    failing keys and its report, warnings included, are stored under an id that
    follows from its rows, so offering the same candidate again changes nothing.
    """
    store = Store(spark, root)
    table = StoredTable(spark, root, FACT, FACT_PARTITION)
    written = {FACT: store.write(FACT, candidate, FACT_PARTITION)}
    fct = table.read_folders(written[FACT], candidate.schema)
    offered = F.lit(content_id(fct)).alias("candidate")

    schemas = {FACT: candidate.schema.json()}
    findings = fact_findings(fct, dim, now).select("*", offered)
    written[FINDINGS] = store.write(FINDINGS, findings, "candidate")
    stored_findings = StoredTable(spark, root, FINDINGS).read_folders(written[FINDINGS], findings.schema)
    report = fact_report(fct, stored_findings).select("*", offered)
    written[REPORT] = store.write(REPORT, report, "candidate")

    accepted = not written[FINDINGS]  # a partition exists only where there are rows
    for name, df in ((FINDINGS, findings), (REPORT, report)):
        schemas[name] = df.schema.json()
        replaced = {folder.rpartition("/")[2] for folder in written[REPORT]}
        earlier = [f for f in store.version.folders.get(name, []) if f.rpartition("/")[2] not in replaced]
        written[name] = earlier + written[name]
    if not accepted:
        del schemas[FACT], written[FACT]
    store.publish(schemas, written, {})
    return accepted


def publish_models(spark: SparkSession, w: Warehouse, root: str) -> DataFrame:
    """Publish fact, dimension and mart, or none of them; returns the stored mart.

    When the fact is refused, its findings are stored and the run then fails.
    """
    if not offer_fact(spark, root, w.fct_orders, w.dim_contractors):
        raise quality.DataQualityError(f"the order fact was refused; see {FINDINGS} in {root}")
    fct = StoredTable(spark, root, FACT, FACT_PARTITION).read()
    dim, mart = StoredTable(spark, root, "dim_contractors"), StoredTable(spark, root, "mart_contractor_metrics")
    dim.replace(marts.dim_contractors(w.stg_contractors, fct, w.as_of))
    mart.replace(marts.mart_contractor_metrics(dim.read(), fct, w.as_of))
    return mart.read()
