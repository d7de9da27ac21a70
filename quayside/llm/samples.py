"""Bounded samples of labelled rows for training, and the rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.texts import unused_name

_PARTS = 256


def is_held_out(doc_id: Column) -> Column:
    """Every fourth document by a checksum of its id; never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(labels: DataFrame, documents: DataFrame, per_label: int, *columns: Column) -> DataFrame:
    """``label`` and ``columns`` of at most ``per_label`` documents for each label.

    ``labels`` has ``doc_id, label``; held-out documents and null labels take no part.
    Ids are drawn by their hash before any text is read, first within parts of each label,
    so that no task sorts all ids of a common one. Only the drawn ids are broadcast: at most
    ``per_label`` for each distinct label.
    """
    usable = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select(
        "doc_id", "label", F.pmod(F.xxhash64("doc_id", "label"), F.lit(_PARTS)).alias("_part"))

    def first(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label)

    label = unused_name(documents)
    drawn = first(first(usable, "label", "_part"), "label").select("doc_id", F.col("label").alias(label)).distinct()
    named = [c.alias(f"c{i}") for i, c in enumerate(columns)]
    found = documents.where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id").select("doc_id", F.col(label).alias("label"), *named)
    return found.groupBy("doc_id", "label").agg(*[F.first(f"c{i}").alias(f"c{i}") for i in range(len(columns))]).drop("doc_id")
