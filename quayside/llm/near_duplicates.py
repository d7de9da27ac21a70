"""Near-duplicate documents by order-sensitive MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.scratch import Scratch
from quayside.llm.texts import fetch_texts, may_hold, pair_texts, with_text_key
from quayside.llm.words import as_long, hash_words, label_occurrences, mix, shingles
from quayside.sources.tables import read_table

SIMILARITY = 0.8
#: Sketch functions, and the minima that each one keeps. Texts of similarity 0.8 agree on
#: one function with probability of about 0.5, so 16 functions miss one pair in 50,000.
FUNCTIONS = 16
MINIMA = 3
#: Pairs that agree on fewer functions are not compared: of those of similarity 0.8, one in 600.
LEAST_SHARED = 3
#: 64-bit words of a text's outline.
OUTLINE_WORDS = 16

_BLOCK = 1 << 15
#: Texts of one shingle that one task holds against those outside their component.
_BLOCK_TEXTS = 1000
#: Texts whose shingles a task remembers while it compares pairs.
_RECENT_TEXTS = 200
_STEP = np.uint64(0x9E3779B97F4A7C15)


def order_minhash(labels: np.ndarray, functions: int = FUNCTIONS, minima: int = MINIMA) -> np.ndarray:
    """One value per hash function: the labels with the smallest hashes, in text order."""
    seeds = mix(np.arange(1, functions + 1, dtype=np.uint64))[:, None]
    ranks, places = np.empty((functions, 0), np.uint64), np.empty((functions, 0), np.int64)
    for at in range(0, len(labels), _BLOCK):
        block = labels[at:at + _BLOCK]
        ranks = np.hstack([ranks, mix(block[None, :] ^ seeds)])
        places = np.hstack([places, np.broadcast_to(np.arange(at, at + len(block)), (functions, len(block)))])
        if ranks.shape[1] > minima:
            least = np.argpartition(ranks, minima - 1, axis=1)[:, :minima]
            ranks, places = np.take_along_axis(ranks, least, 1), np.take_along_axis(places, least, 1)
    value = seeds[:, 0]
    for column in np.sort(places, axis=1).T:
        value = mix(value * _STEP + labels[column])
    return value


def outline(labels: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of labels fall on each place.

    What two texts share cancels out: their outlines differ in no more bits than there are
    labels that only one of them has.
    """
    bits = OUTLINE_WORDS * 64
    return np.packbits((np.bincount((labels % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in common order, over all shingles of both texts.

    ``left`` and ``right`` hold distinct labels. Matches further off the diagonal than
    ``least`` allows are outside the band: an alignment through them has too many gaps
    to reach it. Results under ``least`` are lower bounds.
    """
    if not len(left) or not len(right):
        return 0.0
    both, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    total = len(left) + len(right)
    if len(both) < least * (total - len(both)):
        return len(both) / (total - len(both))
    near = np.abs(at_left - at_right) <= (1 - least) * max(len(left), len(right)) + 1
    at_left, at_right = at_left[near], at_right[near]
    path = at_right[np.argsort(at_left)]
    common = len(path) if np.all(path[1:] > path[:-1]) else _longest_increase(path)
    return common / (total - common)


def _longest_increase(values: np.ndarray) -> int:
    from bisect import bisect_left

    tails: list[int] = []
    for value in values.tolist():
        at = bisect_left(tails, value)
        tails[at:at + 1] = [value]
    return len(tails)


def _labels(text: pa.StringScalar) -> np.ndarray:
    return label_occurrences(shingles(hash_words(text.as_buffer())[0]))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate([np.empty(0, np.int64), *arrays]))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sketches, outlines = [], [], []
        for text in batch.column("text"):
            labels = _labels(text)
            sizes.append(len(labels))
            sketches.append(as_long(order_minhash(labels)) if len(labels) else np.empty(0, np.int64))
            outlines.append(outline(labels))
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("doc_id"), pa.array(sizes, pa.int64()), _lists(sketches), _lists(outlines)],
                                         ["text_key", "doc_id", "size", "sketch", "outline"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = [_labels(text) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), _lists([as_long(of_text) for of_text in labels]), _lists([outline(of_text) for of_text in labels])],
                                         ["text_key", "labels", "outline"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    recent: dict[int, np.ndarray] = {}  # a text of a crowd stands in many pairs

    def labels(key: int, text: pa.StringScalar) -> np.ndarray:
        if key not in recent:
            if len(recent) >= _RECENT_TEXTS:
                del recent[next(iter(recent))]
            recent[key] = _labels(text)
        return recent[key]

    for batch in batches:
        one, other = (zip(batch.column(key).to_pylist(), batch.column(text), strict=True) for key, text in (("text_key", "text"), ("other_key", "other_text")))
        similar = [aligned_similarity(labels(*a), labels(*b)) >= SIMILARITY for a, b in zip(one, other, strict=True)]
        yield batch.select(["text_key", "other_key"]).filter(pa.array(similar, pa.bool_()))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that follow each other and have the same sketch value and the same next one."""
    last = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([last, np.stack([batch.column(name).to_numpy() for name in ("value", "next_1", "text_key")])])
        same = np.all(rows[:2, 1:] == rows[:2, :-1], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(rows[2, :-1][same]), pa.array(rows[2, 1:][same])], ["text_key", "other_key"])
        last = rows[:, -1:]


def _candidates(texts: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``text_key, other_key, shared``: for each text a few others that share sketch values with it;
    and ``text_key, value`` of the values where more pairs exist than these.

    Within a sketch value of up to three texts each meets the one of the smallest and the one
    of the largest key, which makes all pairs. In larger groups it meets the most central one,
    whose values are shared by most texts: copies that were edited apart are less like each
    other than like their original. And it meets its neighbours in the order of the next
    sketch values, if they agree on the next one too. So the pairs grow with the texts,
    whatever the size of a group.
    """
    sketch = F.col("sketch")
    following = [F.element_at(sketch, F.pmod(F.col("place") + step, F.lit(FUNCTIONS)).cast("int") + 1).alias(f"next_{step}") for step in (1, 2)]
    values = texts.where(F.size("sketch") > 0).select("text_key", "sketch", F.posexplode("sketch").alias("place", "value")).select(
        "text_key", "value", *following)
    repeated = scratch.hold("repeated", values.groupBy("value").count().where("count > 1").select("value"))
    several = scratch.save("several", may_hold(values, repeated, "value"))
    ends = several.groupBy("value").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.count(F.lit(1)).alias("texts"))
    held = scratch.save("held", several.join(scratch.hold("ends", ends.where("low < high")), "value"))
    crowded = held.where("texts > 3")
    central = scratch.hold("central", crowded.withColumn("reach", F.sum("texts").over(Window.partitionBy("text_key"))).groupBy("value").agg(
        F.max_by("text_key", F.struct("reach", "text_key")).alias("other_key")))
    order = ["value", "next_1", "next_2", "text_key"]
    beside = crowded.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "text_key long, other_key long")
    met = held.where("texts <= 3").select("text_key", F.explode(F.array("low", "high")).alias("other_key")).union(
        crowded.join(central, "value").select("text_key", "other_key")).union(beside)
    pairs = scratch.hold("met", met.where("text_key != other_key").select(
        F.least("text_key", "other_key").alias("text_key"), F.greatest("text_key", "other_key").alias("other_key")).distinct())
    one = may_hold(texts, held.select("text_key"), "text_key").select("text_key", "size", "sketch", "outline")
    other = one.select(F.col("text_key").alias("other_key"), *[F.col(c).alias(f"other_{c}") for c in ("size", "sketch", "outline")])
    agreeing = F.size(F.filter(F.zip_with("sketch", "other_sketch", lambda a, b: a == b), lambda same: same))
    candidates = scratch.save("candidates", pairs.join(one, "text_key").join(other, "other_key").where(_alike()).select(
        "text_key", "other_key", agreeing.alias("shared")).where(F.col("shared") >= LEAST_SHARED))
    scratch.drop("repeated", "several", "ends", "central", "met")
    return candidates, held.where("texts > 3").select("text_key", "value")


def _unmet(documents: DataFrame, texts: DataFrame, crowded: DataFrame, members: DataFrame, scratch: Scratch) -> DataFrame:
    """``text_key, other_key, shared``: every pair of texts in crowded values that can be similar and is not yet joined.

    Two texts of n and m shingles are similar only if they share s / (1 + s) * (n + m) of them,
    s being the similarity. With the shingles of each text put in order, those of the fewest
    texts first, such a pair has a common one before either text has too few left. Most
    texts that stay apart from a crowd do so by shingles of their own, and meet nobody here.
    Of the others, outlines rule out most pairs without a look at the texts.
    """
    placed = scratch.save("placed", crowded.join(members, "text_key", "left").select("text_key", "value", F.coalesce("component", "text_key").alias("component")))
    split = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = scratch.hold("apart", placed.join(split, "value").select("text_key", "component").distinct())
    bodies = fetch_texts(documents, may_hold(texts, apart, "text_key").join(apart, "text_key"), scratch)
    shingled = scratch.save("labels", bodies.mapInArrow(_shingles, "text_key long, labels array<long>, outline array<long>"))
    labels = shingled.join(apart, "text_key").select(
        "text_key", "component", F.size("labels").alias("size"), F.explode("labels").alias("label"))
    known = scratch.hold("known", labels.groupBy("label").agg(F.count(F.lit(1)).alias("texts"), F.min("size").alias("least")).where("texts > 1"))
    of_text = Window.partitionBy("text_key")
    left = F.count(F.lit(1)).over(of_text) - F.row_number().over(of_text.orderBy("texts", "label")) + 1
    # The largest text that can still share enough when this is the first common shingle.
    reach = left * (1 + SIMILARITY) / SIMILARITY - F.col("size") + 1e-6
    common = scratch.save("common", may_hold(labels, known, "label").join(known, "label"))
    rarest = common.withColumn("reach", reach).where(F.col("reach") >= F.greatest("least", SIMILARITY * F.col("size"))).groupBy(
        "text_key", "component", "size").agg(F.collect_list(F.struct("label", "reach")).alias("rarest"))
    rows = scratch.save("rows", rarest.join(shingled.select("text_key", "outline"), "text_key").select(
        "text_key", "component", "size", "outline", F.inline("rarest")))
    parts = rows.groupBy("label", "component").agg(F.count(F.lit(1)).alias("texts"))
    dealt = scratch.hold("dealt", parts.groupBy("label").agg(
        F.max_by("component", F.struct("texts", "component")).alias("main"), F.ceil(F.sum("texts") / _BLOCK_TEXTS).alias("blocks"),
        F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    rows = rows.join(dealt, "label")
    outside = rows.where("component != main").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    every = rows.select("label", F.pmod("text_key", "blocks").alias("block"), (F.col("component") == F.col("main")).alias("in_main"),
                        *[F.col(c).alias(f"other_{c}") for c in ("text_key", "component", "size", "outline", "reach")])
    unlinked = (F.col("component") != F.col("other_component")) & (F.col("in_main") | (F.col("text_key") < F.col("other_text_key")))
    able = (F.col("other_size") <= F.col("reach")) & (F.col("size") <= F.col("other_reach"))
    unmet = scratch.save("unmet", outside.join(every, ["label", "block"]).where(unlinked & able & _alike()).groupBy(
        F.least("text_key", "other_text_key").alias("text_key"), F.greatest("text_key", "other_text_key").alias("other_key")).agg(
        F.count(F.lit(1)).alias("shared")))
    scratch.drop("placed", "apart", "wanted", "labels", "known", "common", "rows", "dealt")
    return unmet


def _alike() -> Column:
    """Whether the sizes and outlines of two texts allow the similarity at all."""
    differing = sum((F.bit_count(F.col("outline")[i].bitwiseXOR(F.col("other_outline")[i])) for i in range(OUTLINE_WORDS)), F.lit(0))
    return (F.least("size", "other_size") >= SIMILARITY * F.greatest("size", "other_size")) & (
        differing <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) + 1e-6)


def _closest(pairs: DataFrame) -> DataFrame:
    """For each text the pair in which most functions agree."""
    sides = pairs.select("text_key", "other_key", F.explode(F.array("text_key", "other_key")).alias("of"), "shared")
    best = sides.groupBy("of").agg(F.max(F.struct("shared", "text_key", "other_key")).alias("pair"))
    return best.select("pair.text_key", "pair.other_key").distinct()


def _still_apart(pairs: DataFrame, members: DataFrame) -> DataFrame:
    others = members.select(F.col("text_key").alias("other_key"), F.col("component").alias("other"))
    return pairs.join(members, "text_key", "left").join(others, "other_key", "left").where(
        F.coalesce("component", "text_key") != F.coalesce("other", "other_key")).select("text_key", "other_key")


def _similar(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    return pair_texts(pairs, bodies).mapInArrow(_verify, "text_key long, other_key long")


def _links(documents: DataFrame, texts: DataFrame, candidates: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``text_key, component``: the components ``members`` joined by all similar pairs among ``candidates``."""
    scratch = Scratch(documents.sparkSession, "near-duplicate-links")
    first = scratch.hold("first", _closest(candidates))
    paired = candidates.select("text_key").union(candidates.select("other_key")).distinct()
    bodies = scratch.save("bodies", fetch_texts(documents, texts.join(paired, "text_key"), scratch))
    joined = connected_components(_similar(first, bodies), members)
    open_pairs = scratch.save("open", _still_apart(candidates.join(first, ["text_key", "other_key"], "left_anti"), joined))
    if not open_pairs.isEmpty():
        joined = connected_components(_similar(open_pairs, bodies), joined)
    scratch.drop("first", "open", "wanted", "bodies")
    return joined


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, class_id, class_size, is_kept`` for every document.

    Documents are linked when they share at least 0.8 of their five-word shingles in the
    same order; linked documents form a class, named by its smallest ``doc_id``, which is
    the one to keep. Equal texts are always linked. A null text is a class of its own.
    Repeated rows of a kept document are all marked as kept. A null ``doc_id`` names a
    class only if every document of it has none.

    Each text first meets a few of those that share one of its 16 sketch values. It is
    compared with the one that shares most values first, then with the others unless links
    connect them by then. All other pairs that share values follow, as far as their texts are
    still apart, so the classes are those that comparing every such pair would give.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = scratch.save("texts", with_text_key(documents).select("text_key", "doc_id", "text").mapInArrow(
        _sketch, "text_key long, doc_id long, size long, sketch array<long>, outline array<long>").groupBy("text_key").agg(
        F.min("doc_id").alias("keeper_id"), F.count(F.lit(1)).alias("copies"),
        F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("outline").alias("outline")))
    candidates, crowded = _candidates(texts, scratch)
    members = _links(documents, texts, candidates)
    unmet = _unmet(documents, texts, crowded, members, scratch)
    if not unmet.isEmpty():
        members = _links(documents, texts, unmet, members)
    scratch.drop("candidates", "held", "unmet")
    grouped = texts.select("text_key", "keeper_id", "copies").join(members, "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))
    classes = scratch.hold("classes", grouped.groupBy("component").agg(
        F.min("keeper_id").alias("class_id"), F.sum("copies").alias("class_size"),
        F.min_by("text_key", F.struct(F.col("keeper_id").isNull(), "keeper_id", "text_key")).alias("kept_key")).where("class_size > 1"))
    placed = scratch.save("marked", grouped.join(classes, "component").select("text_key", "class_id", "class_size", "kept_key"))
    scratch.drop("texts", "classes")
    keyed = documents.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    alone = F.col("class_size").isNull()
    return keyed.join(placed, "text_key", "left").select(
        "doc_id", "text_key", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("kept_key")))).alias("is_kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without all but one row of each near-duplicate class.

    Whole texts are shuffled once, and not at all where few documents go.
    """
    marked = near_duplicate_classes(documents)
    scratch = Scratch(documents.sparkSession, "dropped-duplicates")
    dropped = scratch.save("dropped", marked.where("class_size > 1").groupBy("text_key", "doc_id").agg(
        F.first("is_kept").alias("is_kept"), F.count(F.lit(1)).alias("rows")).where("not is_kept or rows > 1"))
    held = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("held_key"))

    def same(others: DataFrame) -> Column:
        return (F.col("held_key") == others["text_key"]) & F.col("row.doc_id").eqNullSafe(others["doc_id"])

    stay = held.join(dropped, same(dropped), "left_anti").select("row.*")
    repeated = dropped.where("is_kept")
    if repeated.isEmpty():  # no kept document has repeated rows
        return stay
    once = held.join(repeated, same(repeated), "left_semi").dropDuplicates(["held_key"])
    return stay.unionByName(once.select("row.*"))


def run_near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_classes(read_table(spark, root, "documents"))
