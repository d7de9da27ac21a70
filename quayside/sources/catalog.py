"""Tables in the session catalog, for end users who query by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STALE = "LOCATION_ALREADY_EXISTS"


def _fresh_location(spark: SparkSession, name: str) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"


def _blocked_by_stale_folder(error: PySparkException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else None
    return condition == _STALE or _STALE in str(error)


def publish_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Creates or replaces the managed table ``name`` with the rows of ``df``.

    A folder left at the table's default location by a session whose catalog is
    gone blocks a managed table of that name. It is left untouched: the table is
    then created over a new folder of its own under the warehouse folder, and is
    queried by name like any other.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(name)
    except PySparkException as error:
        if not _blocked_by_stale_folder(error):
            raise
        location = _fresh_location(spark, name)
        writer.save(location)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def create_table(spark: SparkSession, name: str, columns_ddl: str, fmt: str = "parquet") -> None:
    """Creates an empty typed table ``name`` (replacing an existing one), managed when
    its default location is free, else over a new folder of its own."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    try:
        spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING {fmt}")
    except PySparkException as error:
        if not _blocked_by_stale_folder(error):
            raise
        spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING {fmt} LOCATION '{_fresh_location(spark, name)}'")
    spark.catalog.refreshTable(name)


def table_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``table_name, row_count`` for each table, counted by querying the catalog by name."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
