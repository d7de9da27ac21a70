"""Preparation of the ``documents`` table for training: filter, deduplicate, decontaminate, pack.

Each stage takes a session, the documents kept so far and the folder of tables. ``run``
applies them in order; each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import decontamination, language, near_duplicates, packing, passages
from quayside.llm.scratch import Scratch
from quayside.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is recognised."""
    return language.keep_identified(docs, language.train_on_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves each passage that several documents share in one of them only."""
    return passages.cut_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokenized documents in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = scratch.save(name, stage(spark, docs, sf_dir))
    return docs
