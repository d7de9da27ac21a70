"""Documents that hold items of an evaluation benchmark, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.sources.tables import read_table

CONTAINMENT = 0.8
SHINGLE_WORDS = 5
#: Smallest shingle hashes kept of each item. Of 16, a document that holds 0.8 of an
#: item has fewer than a quarter once in ten million times.
SKETCH = 16
LEAST_HITS = 0.25


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _runs(words: Column, size: Column | int) -> Column:
    """The distinct hashes of all runs of ``size`` words."""
    size = F.lit(size) if isinstance(size, int) else size
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.xxhash64(F.slice(words, at, size)))
    return F.when((size > 0) & (F.size(words) >= size), F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>"))


def _with_words(texts: DataFrame) -> DataFrame:
    """Adds ``words``.

    They come out of a generator of one row: the optimizer cannot copy the split into
    filters above, where it would run again for every word.
    """
    return texts.select("*", F.explode_outer(F.array(_words(F.coalesce("text", F.lit(""))))).alias("words"))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_key, run_words, shingles``: an item's runs of five words, or the whole of a shorter one."""
    sized = _with_words(items).withColumn("run_words", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    return sized.select("item_key", "run_words", _runs(F.col("words"), F.col("run_words")).alias("shingles")).where("run_words > 0")


def sketch_items(items: DataFrame) -> DataFrame:
    """``value, item_key, partition, run_words, reach, needed``: one row for each MinHash value of each item.

    Items are partitioned by size, in powers of two, those under five words by their words.
    A sketch is an item's SKETCH smallest shingle hashes, so the larger the items of a
    partition, the smaller its largest value: ``reach`` bounds the document hashes that can
    matter to the partition.
    """
    sketches = items.select("item_key", "run_words", F.size("shingles").alias("size"), F.slice(F.array_sort("shingles"), 1, SKETCH).alias("sketch"))
    parted = sketches.withColumn("partition", F.floor(F.log2("size")).cast("int") * SHINGLE_WORDS + F.col("run_words") - 1).withColumn(
        "needed", F.greatest(F.lit(1), F.ceil(F.size("sketch") * LEAST_HITS)))
    reach = parted.groupBy("partition").agg(F.max(F.element_at("sketch", -1)).alias("reach"))
    return parted.join(reach, "partition").select("item_key", "partition", "run_words", "reach", "needed", F.explode("sketch").alias("value"))


def _document_values(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """``text_key, partition, value``: each text's shingle hashes, for every partition that they can matter to."""
    sizes = sorted({p.run_words for p in partitions})
    runs = F.array(*[F.struct(F.lit(size).alias("run_words"), _runs(F.col("words"), size).alias("values")) for size in sizes])
    values = _with_words(texts).select("text_key", F.explode(runs).alias("runs")).select(
        "text_key", "runs.run_words", F.explode("runs.values").alias("value"))
    met = [F.when((F.col("run_words") == p.run_words) & (F.col("value") <= p.reach), p.partition) for p in partitions]
    return values.select("text_key", "value", F.explode(F.array(*met)).alias("partition")).where("partition is not null")


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment``: documents that hold at least 0.8 of an item's five-word shingles.

    A document's hashes meet the items' sketches, partition by partition; pairs with enough
    common values are checked against all shingles of the item. An item of one to four words
    is found wherever these stand in a row, so leave out items too short to mean anything;
    one without words is never found. Repeated documents are all returned, and an empty
    benchmark finds none. Each distinct text of the benchmark is an item of its own,
    whatever its ``item_id``: ids may repeat between test sets or be null.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    named = benchmark.where(F.col("text").isNotNull()).select("item_id", "text", F.xxhash64("text").alias("item_key"))
    items = scratch.save("items", item_shingles(named.select("item_key", "text").dropDuplicates(["item_key"])))
    sketches = scratch.save("sketches", sketch_items(items))
    # At most one row for each power of two and each length under five words.
    partitions = sketches.select("partition", "run_words", "reach").distinct().collect() or [
        Row(partition=0, run_words=SHINGLE_WORDS, reach=None)]
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    met = _document_values(texts, partitions).join(sketches.drop("run_words", "reach"), ["partition", "value"])
    candidates = scratch.save("candidates", met.groupBy("text_key", "item_key").agg(
        F.count(F.lit(1)).alias("hits"), F.first("needed").alias("needed")).where("hits >= needed").select("text_key", "item_key"))
    sizes = sorted({p.run_words for p in partitions})
    suspects = _with_words(texts.join(candidates.select("text_key").distinct(), "text_key", "left_semi")).select(
        "doc_id", "text_key", F.flatten(F.array(*[_runs(F.col("words"), size) for size in sizes])).alias("shingles"))
    wanted = items.withColumnRenamed("shingles", "item_shingles")
    held = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    return suspects.join(candidates, "text_key").join(wanted, "item_key").select(
        "doc_id", "item_key", held.alias("containment"), "text_key").where(F.col("containment") >= CONTAINMENT).join(
        named.select("item_id", "item_key").distinct(), "item_key").select("doc_id", "item_id", "containment", "text_key")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = Scratch(documents.sparkSession, "contaminated").save(
        "texts", find_contamination(documents, benchmark).select("text_key").distinct())
    held = documents.select(F.struct("*").alias("row"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    return held.join(found, "text_key", "left_anti").select("row.*")


def run_find_contamination(spark: SparkSession, root: str) -> DataFrame:
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "item_id", "containment")
