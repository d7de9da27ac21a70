"""Connected components of links between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch

#: Steps that a key follows towards smaller neighbours in one round.
_STEPS = 3


def connected_components(links: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``text_key, component`` for every key in ``links`` (``text_key, other_key``).

    A component is named by its smallest key. In each round every key goes to its smallest
    neighbour, to that one's smallest neighbour and so on, and the links are redrawn between
    the keys reached. With hashes as keys a constant share of them goes in each round, so
    later rounds cost little. ``links`` is read once.

    With ``members``, components found before, the links join these, and only components
    with a link to another one are looked at again.
    """
    scratch = Scratch(links.sparkSession, "components")
    first = links.where("text_key != other_key") if members is None else _between(links, members)
    ends = F.explode(F.array(F.struct("text_key", "other_key"), F.struct(F.col("other_key").alias("text_key"), F.col("text_key").alias("other_key"))))
    edges = scratch.save("edges-0", first.select(ends.alias("edge")).select("edge.*").distinct())
    if members is not None and edges.isEmpty():
        scratch.drop("edges-0")
        return members
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        least = scratch.hold(f"least-{turn}", edges.groupBy("text_key").agg(F.min("other_key").alias("other_key")).select(
            "text_key", F.least("text_key", "other_key").alias("component")))
        reached = least
        for _ in range(_STEPS - 1):
            reached = _follow(reached, least)
        reached = scratch.hold(f"reached-{turn}", reached)
        labels = reached if labels is None else _follow(labels, reached)
        turn += 1
        edges = scratch.save(f"edges-{turn}", _between(edges, reached).distinct())
    if members is not None:
        labels = _follow(members, labels).union(labels.join(members, "text_key", "left_anti"))
    found = scratch.save("components", labels)
    scratch.drop(f"edges-{turn}", *[f"{name}-{i}" for name in ("edges", "least", "reached") for i in range(turn)])
    return found


def _follow(labels: DataFrame, onward: DataFrame) -> DataFrame:
    """``labels`` with each component replaced by that of its name in ``onward``, if it is there."""
    named = onward.select(F.col("text_key").alias("component"), F.col("component").alias("next"))
    return labels.join(named, "component", "left").select("text_key", F.coalesce("next", "component").alias("component"))


def _between(links: DataFrame, members: DataFrame) -> DataFrame:
    """``text_key, other_key``: the links between different components, drawn between their names."""
    one = members.select("text_key", F.col("component").alias("one"))
    other = members.select(F.col("text_key").alias("other_key"), F.col("component").alias("other"))
    return links.join(one, "text_key", "left").join(other, "other_key", "left").select(
        F.coalesce("one", "text_key").alias("text_key"), F.coalesce("other", "other_key").alias("other_key")).where("text_key != other_key")
