"""Distinct texts of a corpus: copies are handled once and share one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch

#: A key filter has rows of so many 64-bit words; a row serves 128 keys until there are as many rows as this.
_FILTER_WORDS = 16
_FILTER_ROWS = 1 << 18


def with_text_key(documents: DataFrame) -> DataFrame:
    """``doc_id, text, text_key`` of the rows that have a text.

    The key is a 64-bit hash of the whole text: among ten billion texts, about three
    pairs are expected to share one by chance.
    """
    return documents.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def unused_name(table: DataFrame) -> str:
    """A column name that ``table`` does not have."""
    return "_" * (1 + max(map(len, table.columns)))


def may_hold(rows: DataFrame, keys: DataFrame, *columns: str, how: str = "left_semi") -> DataFrame:
    """The rows whose ``columns`` stand in ``keys``, and a few per cent of the others.

    A join with a long list moves every row to find the few that match. Here each key sets
    three bits in a small table (a Bloom filter) that is sent to the rows instead, so that
    an exact join afterwards moves little more than its matches. The table stays under
    40 MB; with very many keys it lets more of the other rows through. ``keys`` is read
    twice and should be a written table. With ``how="left_anti"`` come exactly the rows left out.
    """
    size = min(keys.count() // (8 * _FILTER_WORDS) + 1, _FILTER_ROWS)
    code = F.xxhash64(*columns)

    def part(shift: int, values: int) -> Column:
        return F.pmod(F.shiftrightunsigned(code, shift), F.lit(values).cast("long"))

    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), part(shift, 64).cast("int")))
    word, slot = part(18, _FILTER_WORDS).cast("int"), part(22, size)
    marked = keys.select(slot.alias("filter_slot"), word.alias("word"), bits.alias("bits")).repartition("filter_slot")
    words = [F.bit_or(F.when(F.col("word") == i, F.col("bits")).otherwise(F.lit(0).cast("long"))) for i in range(_FILTER_WORDS)]
    table = marked.groupBy("filter_slot").agg(F.array(*words).alias("filter_words"))
    return rows.join(F.broadcast(table), (slot == F.col("filter_slot")) & (F.col("filter_words")[word].bitwiseAND(bits) == bits), how)


def fetch_texts(documents: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """``text_key, text`` for each row of ``wanted`` (``text_key, keeper_id``), once per key.

    ``keeper_id`` names one document that holds the text, so that a text with very many
    copies is not read from all of them. Only texts that may be wanted are shuffled.
    """
    wanted = scratch.save("wanted", wanted.select("text_key", F.col("keeper_id").alias("doc_id")))
    held = may_hold(with_text_key(documents), wanted, "text_key", "doc_id")
    return held.select("text_key", "text").dropDuplicates(["text_key"]).join(wanted, "text_key", "left_semi")


def pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_key, other_key, text, other_text`` for pairs of keys, a written table."""
    first = may_hold(texts, pairs.select("text_key"), "text_key")
    others = may_hold(texts, pairs.select(F.col("other_key").alias("text_key")), "text_key").select(
        F.col("text_key").alias("other_key"), F.col("text").alias("other_text"))
    return pairs.join(first, "text_key").join(others, "other_key").select("text_key", "other_key", "text", "other_text")


def pairs_by_shared_values(values: DataFrame, scratch: Scratch) -> DataFrame:
    """Distinct pairs ``text_key < other_key`` of texts with a common value in ``values`` (``text_key, value``).

    Each text is paired with the one of the smallest key that has the value, so the pairs of
    a value grow with its texts, not with their square.
    """
    shared = scratch.save("shared", values.groupBy("value").agg(F.min("text_key").alias("low"), F.count(F.lit(1)).alias("texts")).where("texts > 1"))
    pairs = scratch.save("pairs", may_hold(values, shared, "value").join(shared, "value").where("low < text_key").select(
        F.col("low").alias("text_key"), F.col("text_key").alias("other_key")).distinct())
    scratch.drop("shared")
    return pairs
