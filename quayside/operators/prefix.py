"""Running maxima over a global order, computed in parallel."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.keys import ascending
from quayside.session import checkpoint_dir

_PART = "__prefix_part"
_CARRY = "__prefix_carry"


def _running_max_before(value: str, out: str):
    """Per partition, in row order: the maximum of the carried-in value and all earlier rows."""
    nothing = np.iinfo(np.int64).min

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = None
        for pdf in batches:
            if seen is None:
                carry = pdf[_CARRY].iloc[0] if len(pdf) else None
                seen = nothing if carry is None or pd.isna(carry) else int(carry)
            values = pdf[value].to_numpy(dtype=np.int64)
            running = np.maximum.accumulate(np.concatenate([[seen], values]))
            before = pd.array(running[:-1], dtype="Int64")
            before[running[:-1] == nothing] = pd.NA
            seen = int(running[-1])
            yield pdf.drop(columns=[_PART, _CARRY]).assign(**{out: before})

    return run


def max_of_earlier(df: DataFrame, order_by: Sequence[str], value: str, out: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the greatest non-null ``value`` (a long) among all rows strictly
    earlier in ``order_by``, null for the first row. ``order_by`` must be total.

    A window over the whole table would run in one task. Instead the rows are
    range-partitioned on the order, sorted within partitions and checkpointed to
    the shared checkpoint folder, so partitions stay fixed. The maximum of each
    partition gives, through a table with one row per partition, the maximum
    carried into the next; a pandas pass over each partition, in order, finishes
    the running maximum. No shuffle moves rows after the range partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = ascending(order_by)
    rows = df.where(F.col(value).isNotNull())
    ranged = rows.repartitionByRange(num_partitions, *order) if num_partitions else rows.repartitionByRange(*order)
    ordered = (ranged.sortWithinPartitions(*order)
               .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=False))
    maxima = ordered.groupBy(_PART).agg(F.max(value).alias("__pmax"))
    carries = maxima.select(
        _PART, F.max("__pmax").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias(_CARRY)
    )
    with_carry = ordered.join(F.broadcast(carries), _PART, "left")
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.LongType())])
    return with_carry.select(*df.columns, _PART, _CARRY).mapInPandas(_running_max_before(value, out), out_schema)
