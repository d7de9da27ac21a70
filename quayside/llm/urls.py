"""Allow and block rules for URLs, matched by host suffix and path prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

#: Host, path and verdict of each rule of the page crawl.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
NO_RULE_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _hash_prefix(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains where
    the URL's path starts with the rule's. The longest ``host + path`` wins, then the
    longer host, then ``block``. Without a rule the verdict is ``allow``. Null URLs and
    those without ``://`` have an empty host and path, which fit no rule.

    A URL becomes one expression for each pair of host depth and path length that some
    rule has, so the expansion is bounded by the shapes of rules, not their number.
    Expressions meet the rules of a bucket on the first eight digits of a SHA-256; the
    whole digest confirms. Rows come together again under a number of their own, so that a host with
    very many pages spreads evenly.
    """
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        F.col("verdict").alias("rule_verdict"), F.size(F.split("host", r"\.")).alias("depth"), F.length("path").alias("reach"),
        _digest(F.concat("host", "path")).alias("digest")).withColumn("short", _hash_prefix(F.col("digest")))
    buckets = keyed.groupBy("short").agg(F.collect_set(F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict",
        "digest")).alias("bucket"))
    shapes = [(r.depth, r.reach) for r in keyed.select("depth", "reach").distinct().collect()]
    labels = F.split("host", r"\.")
    expressions = [F.when((F.size(labels) >= depth) & (F.length("path") >= reach),
                          F.concat(F.substring_index("host", ".", -depth), F.substring("path", 1, reach)))
                   for depth, reach in shapes]
    parts = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                         url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    spread = parts.select("*", F.explode(F.array(F.lit(None).cast("string"), *expressions)).alias("expression")).where(
        "expression is null or host != ''").withColumn("full", _digest(F.col("expression")))
    met = spread.join(buckets, _hash_prefix(F.col("full")) == F.col("short"), "left")
    confirmed = F.filter("bucket", lambda rule: rule["digest"] == F.col("full"))
    return met.groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max(F.array_max(confirmed)).alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(NO_RULE_VERDICT)).alias("verdict"))


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
