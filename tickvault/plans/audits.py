"""Audit outputs kept as tables: quarantined rows and trades flagged for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def keep_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the audit table at ``path`` with ``df`` and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
