"""Packing of tokenized documents into training sequences."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces packed together. Each group leaves about one sequence unfilled.
GROUP_PIECES = 8192

_CACHED_WORDS = 1_000_000


class _WordIds(dict):
    """Each word's ids as little-endian 32-bit numbers, encoded when first met."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        # The tokenizer splits letters from marks and ignores case, so the plain word's ids serve here too,
        # unless a letter gains a mark in lower case, as the dotted capital I does.
        plain = word.rstrip(string.punctuation)
        if plain != word and plain.lower().isalpha():
            ids = self[plain] + self[word[len(plain):]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _encode(tokenizer_file: str, capacity: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(tokenizer_file)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                # No token spans a space or a line break: the tokenizer drops white space between words.
                ids = b"".join([*map(words.__getitem__, (text or "").replace("\n", " ").split(" ")), end])
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return pieces


def best_fit(lengths: np.ndarray, capacity: int, most_documents: int, most_cost: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin and an offset for each piece, longest first.

    A bin has three capacities: tokens, documents and attention cost (the sum of squared
    lengths). Among the open bins that can take a piece under all three, the one whose
    residual is closest in norm to what the piece needs is chosen. Each capacity is counted
    as a share of its limit and weighs as much as it is in demand: by the number of bins
    that the pieces would fill if there were no other limit. One that ``capacity`` tokens
    cannot exhaust has no weight. A piece that alone costs more than a bin may has its own.
    """
    limits = np.array([capacity, most_documents, most_cost], np.float64)
    needs = np.column_stack([lengths, np.ones(len(lengths)), np.minimum(lengths.astype(np.float64) ** 2, most_cost)])
    demand = needs.sum(axis=0) / limits * (limits < [np.inf, capacity, capacity ** 2])
    weights = demand / demand.max(initial=1)
    residual = np.empty((0, 3))
    bins, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    numbers = np.empty(0, np.int64)
    smallest = lengths.min(initial=capacity)
    for i in order.tolist():
        need = needs[i]
        fits = np.flatnonzero((residual >= need).all(axis=1))
        if len(fits):
            at = fits[np.argmin((((residual[fits] - need) / limits) ** 2) @ weights)]
        else:
            at = len(residual)
            residual, numbers, opened = np.vstack([residual, limits]), np.append(numbers, opened), opened + 1
        bins[i], offsets[i] = numbers[at], capacity - residual[at, 0]
        residual[at] -= need
        if residual[at, 0] < smallest:  # full: no piece left can enter
            residual, numbers = np.delete(residual, at, axis=0), np.delete(numbers, at)
    return bins, offsets


def _pack(capacity: int, most_documents: int, most_cost: int):
    def group(pieces: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(pieces["length"].to_numpy(), capacity, most_documents, most_cost)
        return pieces.drop(columns="group").assign(sequence_id=(pieces["group"].to_numpy() << 32) + bins, offset=offsets)

    return group


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   most_documents: int | None = None, most_cost: int | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    A document is its token ids and one end token; a null text has the end token only.
    Documents over ``capacity`` tokens are cut into pieces of that length, the last one
    shorter. Pieces of a sequence lie without gaps from offset 0. By default documents
    and attention cost are limited only by what ``capacity`` tokens can hold. A piece whose
    squared length exceeds ``most_cost`` has a sequence to itself. Repeated rows are packed as often as they occur.

    Pieces are dealt into groups of about GROUP_PIECES at random, each packed by one task.
    """
    most_documents, most_cost = most_documents or capacity, most_cost or capacity ** 2
    scratch = Scratch(documents.sparkSession, "packing")
    pieces = scratch.save("pieces", documents.select("doc_id", "text").mapInArrow(
        _encode(tokenizer_file, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        _pack(capacity, most_documents, most_cost),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer())
