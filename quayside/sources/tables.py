"""Parquet tables kept one folder or file per table under a root location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` under ``root`` (``root/name.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
