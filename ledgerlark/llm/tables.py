"""Reading corpus tables, and columns every operator shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """The text of a column as string, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
