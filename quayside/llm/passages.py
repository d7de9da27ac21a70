"""Passages that repeat across documents, found by chaining shared word seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.llm.texts import fetch_texts, may_hold, pair_texts, pairs_by_shared_values, unused_name, with_text_key
from quayside.llm.words import as_long, hash_words, label_occurrences, shingles
from quayside.sources.tables import read_table

PASSAGE_WORDS = 50
SEED_WORDS = 8
#: One seed is kept in every so many neighbours: two texts that agree on a run of
#: SEED_WORDS + SEED_WINDOW - 1 words keep a common seed there.
SEED_WINDOW = 16
#: Chaining charges this much for each word skipped in either text; a seed earns SEED_WORDS.
GAP_COST = 0.1
#: A passage ends where more words than this in a row differ.
LONGEST_GAP = 10


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    out = values[:len(values) - width + 1].copy()
    for k in range(1, width):
        pick(out, values[k:len(values) - width + 1 + k], out=out)
    return out


def seed_places(runs: np.ndarray, window: int = SEED_WINDOW) -> np.ndarray:
    """Places of the runs whose hash is the smallest of some ``window`` neighbours."""
    window = min(window, len(runs))
    if not window:
        return np.empty(0, np.int64)
    least = _slide(np.minimum, runs, window)
    beyond = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(runs == _slide(np.maximum, np.concatenate([beyond, least, beyond]), window))


class _PrefixMaximum:
    """A Fenwick tree that holds, for each position, the best entry at or before it."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)

    def put(self, at: int, entry: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            if entry > self.best[at]:
                self.best[at] = entry
            at += at & -at

    def upto(self, at: int) -> tuple[float, int]:
        """The best entry at positions below ``at``."""
        found = (float("-inf"), -1)
        while at:
            found = max(found, self.best[at])
            at -= at & -at
        return found


def chain_seeds(left: np.ndarray, right: np.ndarray) -> list[list[int]]:
    """Groups matches (a place in each text, by ascending ``left``) into ordered chains.

    A chain goes on as long as the next match earns more than the words skipped cost.
    Every match belongs to one chain; the best chains are taken first.
    """
    heights, ranks = np.unique(right, return_inverse=True)
    tree = _PrefixMaximum(len(heights))
    scores, before = [], []
    for i, (x, y, rank) in enumerate(zip(left.tolist(), right.tolist(), ranks.tolist(), strict=True)):
        reach, last = tree.upto(rank)
        gain = reach - GAP_COST * (x + y)
        scores.append(SEED_WORDS + max(gain, 0.0))
        before.append(last if gain > 0 else -1)
        tree.put(rank, (scores[i] + GAP_COST * (x + y), i))
    chains, used = [], [False] * len(scores)
    for i in sorted(range(len(scores)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest start of both where no more than LONGEST_GAP words in a row differ and most agree."""
    size = min(len(left), len(right))
    same = np.flatnonzero(left[:size] == right[:size])
    if not len(same):
        return 0
    apart = np.flatnonzero(np.diff(same, prepend=-1) > LONGEST_GAP + 1)
    same = same[:apart[0]] if len(apart) else same
    mostly = np.flatnonzero(np.arange(1, len(same) + 1) >= 0.8 * (same + 1))
    return int(same[mostly[-1]]) + 1 if len(mostly) else 0


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The first place of each wanted value, or -1."""
    known, first = np.unique(values, return_index=True)
    found = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[found] == wanted, first[found], -1)


def align(left: np.ndarray, right: np.ndarray, least: int = PASSAGE_WORDS) -> list[tuple[int, int, int, int]]:
    """Passages common to two texts, given as word hashes: ``start, end`` in each, in words."""
    runs, others = shingles(left, SEED_WORDS), shingles(right, SEED_WORDS)
    if not len(runs) or not len(others):
        return []
    labels = label_occurrences(runs)
    at_left = seed_places(labels)
    at_right = _places(label_occurrences(others), labels[at_left])
    at_right = np.where(at_right < 0, _places(others, runs[at_left]), at_right)
    at_left, at_right = at_left[at_right >= 0], at_right[at_right >= 0]
    size, out = min(SEED_WORDS, len(left), len(right)), []
    for chain in chain_seeds(at_left, at_right):
        x, y = at_left[chain].tolist(), at_right[chain].tolist()
        part = [x[0], x[0] + size, y[0], y[0] + size]
        parts = [part]
        for a, b in zip(x[1:], y[1:], strict=True):
            gap, other = left[part[1]:a], right[part[3]:b]
            ahead = _agreeing(gap, other)
            behind = _agreeing(gap[ahead:][::-1], other[ahead:][::-1])
            if max(len(gap), len(other)) - ahead - behind > LONGEST_GAP:
                part = [a, a + size, b, b + size]
                parts.append(part)
            else:
                part[1], part[3] = a + size, b + size
        for s, e, t, f in parts:
            reach = 4 * (SEED_WORDS + SEED_WINDOW)
            ahead = _agreeing(left[e:e + reach], right[f:f + reach])
            behind = _agreeing(left[max(0, s - reach):s][::-1], right[max(0, t - reach):t][::-1])
            if min(e - s, f - t) + ahead + behind >= least:
                out.append((s - behind, e + ahead, t - behind, f + ahead))
    return out


def _characters(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets as counts of code points."""
    data, places = np.frombuffer(text, np.uint8), np.unique(offsets)
    steps = [np.count_nonzero(data[a:b] & 0xC0 != 0x80) for a, b in zip([0, *places], places, strict=False)]
    return np.cumsum(steps)[np.searchsorted(places, offsets)]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, seeds, places, runs = [], [], [], []
        for text in batch.column("text"):
            words = hash_words(text.as_buffer())[0]
            counts.append(len(words))
            if len(words) >= PASSAGE_WORDS:
                labels, whole = label_occurrences(shingles(words, SEED_WORDS)), shingles(words, PASSAGE_WORDS)
                at = seed_places(labels)
                seeds.append(as_long(labels[at]))
                places.append(at)
                # The last run begins PASSAGE_WORDS before the end; seeds after it share its hash.
                runs.append(as_long(whole[np.minimum(at, len(whole) - 1)]))
            else:
                for column in (seeds, places, runs):
                    column.append(np.empty(0, np.int64))
        offsets = np.cumsum([0, *map(len, seeds)], dtype=np.int32)
        held = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (places, seeds, runs)], ["place", "seed", "run"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, held)],
            ["text_key", "doc_id", "words", "seeds"])


_SPANS = "text_key long, source_key long, start long, end long, words long"


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[int, int, int, int, int]] = []
        keys = zip(batch.column("text_key").to_pylist(), batch.column("other_key").to_pylist(), strict=True)
        for (source, copy), source_text, text in zip(keys, batch.column("text"), batch.column("other_text"), strict=True):
            body, origin = text.as_buffer(), source_text.as_buffer()
            words, starts, ends = hash_words(body)
            source_words, source_starts, source_ends = hash_words(origin)
            passages = np.array(align(words, source_words), np.int64).reshape(-1, 4)
            if len(passages):
                s, e, t, f = passages.T
                for key, data, begin, end, span in ((copy, body, starts[s], ends[e - 1], e - s),
                                                    (source, origin, source_starts[t], source_ends[f - 1], f - t)):
                    places = _characters(data, np.concatenate([begin, end])).reshape(2, -1)
                    rows += zip([key] * len(span), [source] * len(span), *places.tolist(), span.tolist(), strict=True)
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "source_key", "start", "end", "words"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``text_key, source_key, start, end, words``: passages of distinct texts that repeat elsewhere.

    ``start`` and ``end`` are code points of the text. Each passage is given both where
    it repeats and in the text it is held against (``text_key = source_key``), which is
    the one of the two with the smaller key.
    """
    scratch = Scratch(documents.sparkSession, "passages")
    return _spans(documents, *_pairs(documents, scratch), scratch)


def _pairs(documents: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Distinct texts, and pairs of them that may share a passage.

    Seeds that only one text has are dropped first; few are left. A common passage then
    shows as the same seeds in a row, also where edits lie between them. Texts are paired by
    hashes of two and of three seeds in a row and of the PASSAGE_WORDS words from a seed on:
    one seed alone would often lead to a text that has only the line around it.
    """
    read = scratch.save("read", with_text_key(documents).select("text_key", "doc_id", "text").mapInArrow(
        _seeds, "text_key long, doc_id long, words long, seeds array<struct<place:long,seed:long,run:long>>"))
    texts = scratch.save("texts", read.groupBy("text_key").agg(
        F.min("doc_id").alias("keeper_id"), F.count(F.lit(1)).alias("copies"), F.first("words").alias("words")))
    # The seeds of a text stay where they were read unless it has copies.
    copied = scratch.save("copied", texts.where("copies > 1").select("text_key"))
    held = read.select("text_key", "seeds")
    again = scratch.save("again", may_hold(held, copied, "text_key").dropDuplicates(["text_key"]))
    seeds = may_hold(held, copied, "text_key", how="left_anti").union(again).select("text_key", F.inline("seeds"))
    common = scratch.save("common", seeds.groupBy("seed").count().where("count > 1").select("seed"))
    kept = may_hold(seeds, common, "seed").join(common, "seed")
    in_order = Window.partitionBy("text_key").orderBy("place")
    second, third = [F.struct(F.lead("place", n).over(in_order).alias("place"), F.lead("seed", n).over(in_order).alias("seed")) for n in (1, 2)]
    rows = kept.select("text_key", "place", "seed", "run", second.alias("second"), third.alias("third"))
    near, nearer = [F.col(f"{c}.place") - F.col("place") <= PASSAGE_WORDS for c in ("second", "third")]
    values = F.array(F.col("run"), F.when(near, F.xxhash64("seed", "second.seed")), F.when(nearer, F.xxhash64("seed", "second.seed", "third.seed")))
    chained = scratch.save("chained", rows.select("text_key", F.explode(F.filter(values, lambda v: v.isNotNull())).alias("value")).distinct())
    pairs = pairs_by_shared_values(chained, scratch)
    scratch.drop("read", "copied", "again", "common", "chained")
    return texts, pairs


def _spans(documents: DataFrame, texts: DataFrame, pairs: DataFrame, scratch: Scratch) -> DataFrame:
    paired = pairs.select("text_key").union(pairs.select("other_key")).distinct()
    bodies = scratch.save("bodies", fetch_texts(documents, texts.join(paired, "text_key"), scratch))
    spans = scratch.save("spans", pair_texts(pairs, bodies).mapInArrow(_align_pairs, _SPANS).distinct())
    scratch.drop("pairs", "wanted", "bodies")
    return spans


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end, words, source_id, is_source`` for each passage of 50 words or
    more that also stands in another document, exactly or with small edits.

    ``start`` and ``end`` are code points. A row with ``is_source`` marks the occurrence
    that the others repeat; a text held by several documents is one passage from end to
    end, whose source is the smallest ``doc_id``. Spans of one document may overlap.
    Repeats within a single document do not count, and null or shorter texts have none.
    """
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    texts, pairs = _pairs(documents, scratch)
    spans = _spans(documents, texts, pairs, scratch)
    sources = texts.select(F.col("text_key").alias("source_key"), F.col("keeper_id").alias("source_id"))
    found = spans.join(sources, "source_key").withColumn("whole", F.lit(False))
    lengths = with_text_key(documents).select("doc_id", "text_key", F.length("text").cast("long").alias("length"))
    copied = texts.where((F.col("copies") > 1) & (F.col("words") >= PASSAGE_WORDS)).select(
        F.col("text_key").alias("source_key"), "text_key", F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("end"),
        "words", F.col("keeper_id").alias("source_id"), F.lit(True).alias("whole"))
    every = scratch.save("found", found.unionByName(copied))
    is_source = (F.col("text_key") == F.col("source_key")) & (~F.col("whole") | F.col("doc_id").eqNullSafe(F.col("source_id")))
    return lengths.join(every, "text_key").select(
        "doc_id", "start", F.coalesce("end", "length").alias("end"), "words", "source_id", is_source.alias("is_source"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest, held = batch.select(list(range(batch.num_columns - 1))), batch.column(batch.num_columns - 1)
        texts, left = [], []
        for text, spans in zip(rest.column("text").to_pylist(), held.to_pylist(), strict=True):
            if spans:
                kept, at = [], 0
                for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
                    kept.append(text[at:max(at, span["start"])])
                    at = max(at, span["end"])
                text = "".join([*kept, text[at:]])
            texts.append(text)
            left.append(not spans or any(map(str.isalnum, text)))
        yield rest.set_column(rest.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).filter(pa.array(left, pa.bool_()))


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with each repeated passage left only in its source.

    Equal texts are left alone: removing whole copies is the work of deduplication. A
    document without a word left is dropped; ``n_chars``, where present, is set anew.
    """
    scratch = Scratch(documents.sparkSession, "cut-passages")
    spans = _spans(documents, *_pairs(documents, scratch), scratch)
    cuts = scratch.save("cuts", spans.where("text_key != source_key").groupBy("text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")))
    scratch.drop("texts", "spans")
    held = documents.select(F.struct("*").alias("row"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    cut = held.join(cuts, "text_key", "left").select("row.*", F.col("spans").alias(unused_name(documents))).mapInArrow(_cut, documents.schema)
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(documents.schema["n_chars"].dataType))
    return cut


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    return repeated_passages(read_table(spark, root, "documents"))
