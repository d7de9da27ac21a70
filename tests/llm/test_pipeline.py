"""The corpus pipeline as a whole, and the faults it once had in single steps."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import packing
from quayside.llm.samples import labelled_sample


def test_pipeline_packs_what_it_kept(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    packed = corpus_pipeline.run(spark, root).collect()
    known = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    assert packed and {r.doc_id for r in packed} < known
    filled = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS


def test_word_ids_equal_the_whole_text():
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_file(packing.default_tokenizer()), packing._WordIds(packing.default_tokenizer())
    for text in ("GELDİ! SEVGİ, İSTANBULDAKİ.", "Plain, PLAIN! Straße? ÉTÉ; été. ŉ! ǅ."):
        ids = b"".join(map(words.__getitem__, text.split(" ")))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_sample_of_documents_with_a_label_column(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("other").alias("label"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label"))
    found = labelled_sample(labels, docs, 20, F.length("text")).groupBy("label").count().collect()
    assert sorted(map(tuple, found)) == [(0, 20), (1, 20)]
