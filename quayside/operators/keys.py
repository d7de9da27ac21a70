"""Dense surrogate keys in a stable order, without sending all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import work_dir

_PART = "__key_part"
_POS = "__key_pos"
_WITHIN_PARTITION = (1 << 33) - 1


def ascending(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending sort order with nulls first; text compares by code point."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def partition_offsets(sizes: dict[int, int]) -> Column:
    """A literal array whose element ``p + 1`` is the number of rows in partitions before ``p``.

    It is written as one SQL literal, so its size in the plan is one number per
    partition and building it is a single call, however many partitions there are.
    """
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    return F.expr("array(" + ", ".join(f"CAST({o} AS BIGINT)" for o in offsets) + ")") if offsets \
        else F.expr("CAST(array() AS ARRAY<BIGINT>)")


def with_dense_key(df: DataFrame, key: str, order_by: Sequence[str | Column],
                   num_partitions: int | None = None) -> DataFrame:
    """Adds ``key`` numbering the rows 1..N without gaps in ``order_by`` order.

    ``row_number()`` over an unpartitioned window would do the same in a single
    task. Here the rows are range-partitioned on the sort order, sorted within each
    partition and written once to a table in the shared checkpoint folder, each
    row tagged with its partition and position as it is written. Rows in earlier
    partitions sort earlier, so a row's key is the number of rows in earlier
    partitions plus its position. The per-partition row counts (one number per
    partition, however large the data) are read back to the driver and become a
    literal array in the plan, which keeps the table's size estimate (and so its
    eligibility for broadcast joins) that of the written files. The written table
    cuts the lineage, so a lost executor cannot renumber rows. Rows equal in every
    sort column are interchangeable, so sorting by all columns makes the
    numbering deterministic.

    Without ``num_partitions`` adaptive execution sizes the range partitions; it
    only merges neighbouring ones, which keeps them in sort order.
    """
    spark = df.sparkSession
    order = ascending(order_by)
    path = work_dir(spark, f"dense-{key}", create=False)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    (ranged.sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS))
     .write.mode("errorifexists").parquet(path))
    stored = spark.read.parquet(path)
    sizes = {r[_PART]: r["n"] for r in stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offset = F.element_at(partition_offsets(sizes), F.col(_PART) + F.lit(1))
    keyed = stored.withColumn(key, (offset + F.col(_POS).bitwiseAND(F.lit(_WITHIN_PARTITION)) + F.lit(1)).cast("bigint"))
    return keyed.select(key, *df.columns)
