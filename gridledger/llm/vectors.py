"""Embedding tables and their vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.texts import ship_package
from gridledger.sources.tables import read_table


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the embeddings table, without vectors that are null or not finite."""
    ship_package(spark)
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return table.filter(finite(F.col("vector")))
