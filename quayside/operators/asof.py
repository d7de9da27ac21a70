"""As-of joins: the last earlier event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_event(df: DataFrame, events: DataFrame, key: str, at: str, event_at: str, out: str,
                    bucket: str = "hour") -> DataFrame:
    """Adds ``out`` to ``df``: the latest ``event_at`` of ``events`` with the same ``key``
    that is not after ``at``, or null. No row is dropped or repeated.

    One window per key would put a very busy key into one task. Here rows and events meet
    per key and time ``bucket`` (an hour by default), so a busy key spreads over as many
    tasks as it has buckets. What comes from earlier buckets is carried along a table with
    one row per key and bucket, whose size follows the time span and not the events.
    """
    names = {c: f"__row_{i}" for i, c in enumerate(df.columns)}
    slot = F.date_trunc(bucket, "__at").alias("__slot")
    rows = df.select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.struct(*[F.col(c).alias(n) for c, n in names.items()]).alias("__row"))
    told = events.where(F.col(key).isNotNull() & F.col(event_at).isNotNull()).select(
        F.col(key).alias("__key"), F.col(event_at).alias("__at")).distinct()
    findable = F.col("__key").isNotNull() & F.col("__at").isNotNull()
    both = rows.where(findable).select("__key", "__at", "__row", F.lit(None).cast("timestamp").alias("__event")).unionByName(
        told.select("__key", "__at", F.lit(None).cast(rows.schema["__row"].dataType).alias("__row"), F.col("__at").alias("__event")))
    # Events stand before rows of the same time, so that one at that very time counts.
    order = Window.partitionBy("__key", "__slot").orderBy("__at", F.col("__event").isNull())
    within = both.withColumn("__slot", slot).withColumn(
        "__near", F.max("__event").over(order.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("__row").isNotNull())
    slots = both.groupBy("__key", slot).agg(F.max("__event").alias("__last"))
    earlier = slots.select("__key", "__slot", F.max("__last").over(
        Window.partitionBy("__key").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)).alias("__far"))
    found = within.join(earlier.where(F.col("__far").isNotNull()), ["__key", "__slot"], "left").select(
        "__row", F.coalesce("__near", "__far").alias(out))
    alone = rows.where(~findable).select("__row", F.lit(None).cast("timestamp").alias(out))
    return found.unionByName(alone).select(*[F.col(f"__row.{n}").alias(c) for c, n in names.items()], out)
