"""Replacing natural keys by surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(facts: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str, as_name: str,
               null_safe: bool = True) -> DataFrame:
    """Left-joins ``dim`` to ``facts`` and adds the dimension's ``key`` as ``as_name``.

    ``on`` maps fact columns to dimension columns. With ``null_safe`` a null natural
    key matches a null, so a partly null address still finds its key. The join
    keeps every fact row; the dimension must be distinct on its natural key. Spark
    picks the join strategy: small dimensions are broadcast when their measured
    size is under the broadcast threshold, larger ones are sort-merge joined, and
    adaptive execution splits skewed keys.
    """
    renamed = {d: f"__lk_{i}" for i, d in enumerate(on.values())}
    right = dim.select(*[F.col(d).alias(r) for d, r in renamed.items()], F.col(key).alias(as_name))
    cond = [
        (facts[f].eqNullSafe(right[renamed[d]]) if null_safe else facts[f] == right[renamed[d]])
        for f, d in on.items()
    ]
    return facts.join(right, cond, "left").drop(*renamed.values())
