"""Language of a text, by a convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.samples import is_held_out, labelled_sample
from quayside.llm.texts import unused_name
from quayside.sources.tables import read_table

UNKNOWN = "und"
WINDOW_BYTES = 256
FILTER_WIDTHS = (2, 3, 4)
FILTERS = 8
#: Documents of each language that the network learns from, and extracts taken of each.
TRAINING_DOCUMENTS = 400
EXTRACTS = 4
LEAST_SCORE = 0.5

_WINDOWS_AT_ONCE = 64
_BYTES_AT_ONCE = 1 << 18
_PASSES = 12
_RATE = 0.02


def windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The whole text in rows of WINDOW_BYTES, the last one filled up with zeros, and each row's share of it."""
    count = max(1, -(-len(text) // WINDOW_BYTES))
    data = np.zeros(count * WINDOW_BYTES, np.uint8)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    used = np.full(count, WINDOW_BYTES, np.float64)
    used[-1] = max(1, len(text) - (count - 1) * WINDOW_BYTES)
    return data.reshape(count, WINDOW_BYTES), used / used.sum()


@dataclass
class ByteNetwork:
    """Filters of several widths over single bytes, the maximum of each over a window, and a softmax.

    A filter over bytes is a table: one weight for each place in it and each byte.
    """

    languages: list[str]
    tables: list[np.ndarray]  # for each width: place, byte, filter
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        random = np.random.default_rng(seed)
        tables = [random.normal(0, 0.5 / width, (width, 256, FILTERS)).astype(np.float32) for width in FILTER_WIDTHS]
        weights = random.normal(0, 0.1, (FILTERS * len(tables), len(languages))).astype(np.float32)
        return cls(languages, tables, weights, np.zeros(len(languages), np.float32))

    def _respond(self, columns: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Responses by place, window and filter. ``columns`` has a window's bytes in a column, which makes pooling fast."""
        size = len(columns) - len(table) + 1
        out = np.take(table[0], columns[:size], axis=0, mode="clip")
        for place in range(1, len(table)):
            out += np.take(table[place], columns[place:place + size], axis=0, mode="clip")
        return out

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        pooled = []
        for at in range(0, len(data), _WINDOWS_AT_ONCE):
            columns = np.ascontiguousarray(data[at:at + _WINDOWS_AT_ONCE].T, np.intp)
            pooled.append(np.hstack([self._respond(columns, table).max(axis=0) for table in self.tables]))
        return self._classify(np.concatenate(pooled))

    def train(self, data: np.ndarray, labels: np.ndarray, passes: int = _PASSES, batch: int = 64, seed: int = 7) -> None:
        """Gradient descent with Adam's step sizes; max pooling passes a gradient to its window's best place only."""
        random = np.random.default_rng(seed)
        values = [*self.tables, self.weights, self.bias]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(passes):
            order = random.permutation(len(data))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                x, rows = data[some], np.arange(len(some))
                columns = np.ascontiguousarray(x.T, np.intp)
                responses = [self._respond(columns, table) for table in self.tables]
                best = [r.argmax(axis=0) for r in responses]
                pooled = np.hstack([np.take_along_axis(r, b[None], 0)[0] for r, b in zip(responses, best, strict=True)])
                error = self._classify(pooled)
                error[rows, labels[some]] -= 1
                error /= len(some)
                back = (error @ self.weights.T) * (pooled > 0)
                changes = []
                for k, (table, place) in enumerate(zip(self.tables, best, strict=True)):
                    change, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                    for offset in range(len(table)):
                        np.add.at(change[offset], (x[rows[:, None], place + offset], np.arange(FILTERS)), own)
                    changes.append(change)
                changes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                step += 1
                for value, change, mean, square in zip(values, changes, means, squares, strict=True):
                    mean += 0.1 * (change - mean)
                    square += 0.001 * (change * change - square)
                    value -= _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability, averaged over all windows by length."""
        found, at = [], 0
        while at < len(texts):
            some, size = [], 0
            while at < len(texts) and (not some or size < _BYTES_AT_ONCE):
                some.append(windows(texts[at]))
                size, at = size + len(texts[at]), at + 1
            data, shares = (np.concatenate(part) for part in zip(*some, strict=True))
            begins = np.cumsum([0, *(len(share) for _, share in some[:-1])])
            average = np.add.reduceat(self.probabilities(data) * shares[:, None], begins)
            found += [(self.languages[best], float(min(1.0, row[best]))) for row, best in zip(average, average.argmax(axis=1), strict=True)]
        return found


def train_on_documents(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ByteNetwork | None:
    """A network trained on at most ``per_language`` documents for each value of ``lang``; None without any.

    Each document gives EXTRACTS extracts from all parts of its text. Held-out documents are not used.
    """
    step = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) / (EXTRACTS - 1)
    extracts = F.transform(F.sequence(F.lit(0), F.lit(EXTRACTS - 1)),
                           lambda i: F.substring(F.col("text"), (i * step).cast("int") + 1, F.lit(WINDOW_BYTES)))
    rows = labelled_sample(documents.select("doc_id", F.col("lang").alias("label")), documents, per_language, extracts).collect()
    languages = sorted({row.label for row in rows})
    if not languages:
        return None
    pieces = sorted((row.label, piece) for row in rows for piece in set(row.c0) if any(map(str.isalpha, piece)))
    random = np.random.default_rng(7)
    data, labels = [], []
    for label, piece in pieces:
        piece = piece.encode()[:WINDOW_BYTES]
        for size in {len(piece), int(random.integers(min(16, len(piece)), len(piece) + 1))}:  # short texts occur too
            data.append(windows(piece[:size])[0])
            labels.append(languages.index(label))
    network = ByteNetwork.untrained(languages)
    if data:
        network.train(np.concatenate(data), np.array(labels))
    return network


def _answers(network: ByteNetwork | None, texts: pa.Array, lettered: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The language and its score for each text; only texts with a letter are classified."""
    if network is None:
        lettered = pa.array([False] * len(texts), pa.bool_())
    known = texts.filter(lettered)
    found = iter(network.identify([text.as_buffer() for text in known]) if len(known) else ())
    answers = [next(found) if has_letter else (UNKNOWN, 0.0) for has_letter in lettered.to_pylist()]
    return pa.array([name for name, _ in answers], pa.string()), pa.array([float(score) for _, score in answers], pa.float64())


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    The whole text is classified, in windows of 256 bytes. ``lang_pred`` is ``und``, with
    score 0, where a text is null or has no letter, or where nothing could be learned.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, held_out, text, lettered = batch.columns
            yield pa.RecordBatch.from_arrays([doc_id, held_out, *_answers(network, text, lettered)], ["doc_id", "held_out", "lang_pred", "score"])

    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text", _has_letter()).mapInArrow(
        identify, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")


def keep_identified(documents: DataFrame, network: ByteNetwork | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language is known with a score of at least ``least_score``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.select(list(range(batch.num_columns - 1)))
            names, scores = _answers(network, own.column("text"), batch.column(batch.num_columns - 1))
            yield own.filter(pc.and_(pc.not_equal(names, UNKNOWN), pc.greater_equal(scores, least_score)))

    return documents.select("*", _has_letter().alias(unused_name(documents))).mapInArrow(keep, documents.schema)


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    return identify_languages(documents, train_on_documents(documents))
