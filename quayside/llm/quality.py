"""Text quality by a sparse ensemble of rules over simple statistics."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.samples import is_held_out, labelled_sample
from quayside.sources.tables import read_table

GOOD_SCORE = 0.7
#: Labelled documents of each class that the rules are learned from.
TRAINING_DOCUMENTS = 4000

_TREES, _DEPTH, _CUTS, _LEAST_ROWS = 24, 3, 24, 10
_PENALTY, _STEPS = 0.002, 600

#: A rule: statistics (by place), thresholds, and whether each must be exceeded.
Rule = tuple[tuple[int, float, bool], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts and shares of the whole text; an empty or null text has zeros."""
    text = F.coalesce(text, F.lit(""))
    length, lines = F.length(text), F.split(text, "\n")
    words = F.split(text, r"\s+")

    def per_word(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.size(words)

    return {
        "characters": length.cast("double"),
        "word_length": length / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "line_words": F.size(words) / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": per_word(r"\p{Lu}"),
        "digits": per_word("[0-9]"),
        "stops": per_word("[.!?]"),
        "exclamations": per_word("!"),
        "symbols": per_word(r"[#$%&*+/<=>@\\^_`{|}~\[\]]"),
    }


def _grow(x: np.ndarray, y: np.ndarray, columns: np.ndarray, path: Rule, rules: set[Rule]) -> None:
    """Adds the path to every node of a tree that splits by the largest fall in squared error."""
    if path:
        rules.add(path)
    if len(path) == _DEPTH or len(y) < 2 * _LEAST_ROWS or y.min() == y.max():
        return
    best = (1e-6, -1, 0.0)
    for column in columns:
        for cut in np.unique(np.quantile(x[:, column], np.linspace(0, 1, _CUTS + 2)[1:-1])):
            above = x[:, column] > cut
            n = above.sum()
            if _LEAST_ROWS <= n <= len(y) - _LEAST_ROWS:
                apart = y[above].mean() - y[~above].mean()
                best = max(best, (apart * apart * n * (len(y) - n) / len(y) ** 2, int(column), float(cut)))
    _, column, cut = best
    if column >= 0:
        above = x[:, column] > cut
        _grow(x[above], y[above], columns, (*path, (column, cut, True)), rules)
        _grow(x[~above], y[~above], columns, (*path, (column, cut, False)), rules)


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, column] > cut) == over for column, cut, over in rule])


def learn_rules(x: np.ndarray, y: np.ndarray, seed: int = 7) -> tuple[float, list[tuple[float, Rule]]]:
    """An intercept and weighted rules: tree paths whose logistic weights the lasso leaves above 0."""
    if not len(y):
        return 0.0, []
    random, rules = np.random.default_rng(seed), set()
    for _ in range(_TREES):
        rows = random.integers(0, len(y), len(y))
        columns = random.permutation(x.shape[1])[:max(1, x.shape[1] // 2)]
        _grow(x[rows], y[rows], columns, (), rules)
    ordered = sorted(rules)
    design = np.column_stack([np.ones(len(y)), *[_holds(rule, x) for rule in ordered]]).astype(np.float64)
    rate = 4 * len(y) / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(design.shape[1])
    pace = 1.0
    for _ in range(_STEPS):  # proximal gradient with momentum
        step = ahead - rate * design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        after = np.concatenate([step[:1], np.sign(step[1:]) * np.maximum(np.abs(step[1:]) - rate * _PENALTY, 0)])
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, weights, pace = after + (pace - 1) / faster * (after - weights), after, faster
    return float(weights[0]), [(float(w), rule) for w, rule in zip(weights[1:], ordered, strict=True) if w]


def compile_rules(intercept: float, rules: list[tuple[float, Rule]], statistics: list[Column]) -> Column:
    """The probability that the rules give, as one expression."""
    total = F.lit(intercept)
    for weight, rule in rules:
        tests = [statistics[column] > cut if over else statistics[column] <= cut for column, cut, over in rule]
        total = total + F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def train_on_labels(documents: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS) -> tuple[float, list[tuple[float, Rule]]]:
    """Rules learned from at most ``per_label`` documents of each ``quality``; held-out documents are not used."""
    rows = labelled_sample(labels.select("doc_id", F.col("quality").alias("label")), documents, per_label,
                           F.array(*text_statistics(F.col("text")).values())).collect()
    rows.sort(key=lambda row: (row.c0, row.label))
    return learn_rules(np.array([row.c0 for row in rows]), np.array([float(row.label) for row in rows]))


def score_quality(documents: DataFrame, model: tuple[float, list[tuple[float, Rule]]]) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; ``predicted`` is 1 from a score of 0.7."""
    measures = text_statistics(F.col("text"))
    counted = documents.select("doc_id", *[column.alias(name) for name, column in measures.items()])
    score = compile_rules(*model, [F.col(name) for name in measures])
    return counted.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    return score_quality(documents, train_on_labels(documents, read_table(spark, root, "labels")))
