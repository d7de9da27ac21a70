"""Alignment of two tokenizers' tokens over the same text, and how often their ids meet in a corpus."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.sources.tables import read_table

BYTE_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CACHED_WINDOWS = 500_000
_TEXTS_AT_ONCE = 64
_SPACE_MARK = "▁"
_ID_BITS = 32

_PACKED = np.dtype("<u4")
#: Parts the ids of both sides in a window's key; no id is as large.
_BETWEEN = b"\xff" * 4


class _Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.spaced = np.array([token.startswith(b" ") for token in tokens])


class ByteTokenizer(_Vocabulary):
    """Byte-level merges, from a file of base64 tokens and their ids."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__(sorted(ranks, key=ranks.__getitem__))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer(_Vocabulary):
    """Puts a space before each text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._tokenizer = SentencePieceProcessor(model_file=path)
        super().__init__([self._bytes_of(i) for i in range(self._tokenizer.get_piece_size())])

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._tokenizer.id_to_piece(token_id)
        return bytes([int(piece[3:5], 16)]) if self._tokenizer.is_byte(token_id) else piece.replace(_SPACE_MARK, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._tokenizer.encode(texts, num_threads=1)


class Aligner:
    """Aligns the tokens of two tokenizers, each distinct window once."""

    def __init__(self, left: _Vocabulary, right: _Vocabulary):
        self.left, self.right = left, right
        self._windows: dict[bytes, str] = {}

    def align(self, text: str, left: list[int], right: list[int]) -> tuple[list[str], np.ndarray]:
        """The groups of each window, and the links; nothing if the tokens do not give back the text.

        A group ends, and its last two tokens are linked, wherever tokens of both sides end
        at the same byte. A window ends there too if marked tokens, which begin with a
        space, follow on both sides. Windows are told apart by their ids.
        """
        whole = (" " + text).encode(errors="surrogatepass")
        if not text or b"".join(map(self.left.tokens.__getitem__, left)) != whole or b"".join(map(self.right.tokens.__getitem__, right)) != whole:
            return [], np.empty(0, np.int64)
        a, b = np.array(left, _PACKED), np.array(right, _PACKED)
        ends, others = np.cumsum(self.left.lengths[a]), np.cumsum(self.right.lengths[b])
        beside = np.searchsorted(others, ends)
        shared = others[beside] == ends
        last_a, last_b = np.flatnonzero(shared), beside[shared]
        links = a[last_a].astype(np.int64) << _ID_BITS | b[last_b]
        marked = np.append(self.left.spaced[a], True)[last_a + 1] & np.append(self.right.spaced[b], True)[last_b + 1]
        groups = list(zip((last_a + 1).tolist(), (last_b + 1).tolist(), strict=True))
        packed, beside_packed, width, found, known = a.tobytes(), b.tobytes(), a.itemsize, [], self._windows
        i = j = first = 0
        for last in (np.flatnonzero(marked) + 1).tolist():
            k, m = groups[last - 1]
            key = packed[width * i:width * k] + _BETWEEN + beside_packed[width * j:width * m]
            window = known.get(key)
            if window is None:
                if len(known) >= _CACHED_WINDOWS:
                    known.clear()
                window = known[key] = _write_groups(left, right, i, j, groups[first:last])
            found.append(window)
            i, j, first = k, m, last
        return found, links


def _write_groups(left: list[int], right: list[int], i: int, j: int, ends: list[tuple[int, int]]) -> str:
    groups = []
    for k, m in ends:
        groups.append(f"{left[i]}|{right[j]}" if k - i == m - j == 1 else f"{','.join(map(str, left[i:k]))}|{','.join(map(str, right[j:m]))}")
        i, j = k, m
    return ";".join(groups)


_ALIGNED = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
            "groups_sha256": pa.string(), "pairs": pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))}


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """Kept between the tasks of a worker, with its windows."""
    return Aligner(ByteTokenizer(byte_file), PieceTokenizer(piece_file))


def _align_texts(byte_file: str, piece_file: str):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                rows, pairs, times = [], [], []
                for text, a, b in zip(texts, aligner.left.encode(texts), aligner.right.encode(texts), strict=True):
                    windows, links = aligner.align(text, a, b)
                    distinct, counts = np.unique(links, return_counts=True)
                    pairs.append(distinct)
                    times.append(counts)
                    digest = hashlib.sha256(";".join(windows).encode()).hexdigest() if windows else ""
                    rows.append((len(a) if windows else 0, len(b) if windows else 0, len(links), len(links), digest))
                offsets = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
                held = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))], ["pair", "times"])
                scalars = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*_ALIGNED.values()][1:6], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *scalars, pa.ListArray.from_arrays(offsets, held)], list(_ALIGNED))

    return aligned


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) fit on each document.

    Both read the text behind one space; special tokens in it are plain text. Where tokens
    of both end at the same byte, the text is cut into groups, and the two tokens are linked.
    Per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` and ``groups_sha256``,
    the hash of the groups as ``a1,a2|b1;a3|b2,b3``. The count of a pair of ids is the number
    of its links in all documents: ``count_sum`` adds it up over the document's links, and
    ``n_best`` counts the links for which no other A id meets the B id more often. These
    tell which entries of one vocabulary stand in for those of the other.

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have
    no tokens: zeros and an empty hash. Repeated documents all count.
    """
    scratch = Scratch(documents.sparkSession, "token-alignment")
    held = scratch.save("held", documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _align_texts(byte_file, piece_file), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<struct<pair:long,times:long>>").withColumn("row_id", F.monotonically_increasing_id()))
    links = held.select("row_id", F.inline("pairs"))
    counts = scratch.save("counts", links.groupBy("pair").agg(F.sum("times").alias("count")))
    other = F.col("pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    highest = counts.groupBy(other.alias("id")).agg(F.max("count").alias("highest"))
    ranked = scratch.save("ranked", counts.withColumn("id", other).join(highest, "id").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("is_best")))
    sums = links.join(ranked, "pair").groupBy("row_id").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return held.drop("pairs").join(sums, "row_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")


def run_align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Aligns the tokenizer files in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, root, "documents"), os.path.join(folder, BYTE_TOKENIZER_FILE), os.path.join(folder, PIECE_TOKENIZER_FILE))
