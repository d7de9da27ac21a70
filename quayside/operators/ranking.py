"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy(...).limit(n)`` plans a distributed top-k: every task keeps its own
    best ``n`` and only those reach the final merge. Numbering the at most ``n``
    survivors is then trivial. ``order`` must be total for the ranks to be unique.
    """
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *df.columns)
