"""Groups of customers who use the app alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import is_yes
from quayside.plans.clickstream import deduplicate_messages, flatten_clickstream, with_actions
from quayside.session import use_utc, work_dir
from quayside.sources.catalog import publish_table
from quayside.sources.tables import read_table

COUNTS = ["page_views", "clicks", "scrolls", "visits", "presses"]
#: The clustering is started this often; the division with the least spread is taken.
STARTS = 6


def browsing_counts(clicks: DataFrame) -> DataFrame:
    """Per customer: page views, clicks, scrolls, visits of the booking page and presses of Book Now."""
    return with_actions(clicks).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(is_yes("is_page_view")).alias("page_views"), F.count_if(is_yes("is_button_click")).alias("clicks"),
        F.count_if(is_yes("is_scroll_up") | is_yes("is_scroll_down")).alias("scrolls"),
        F.count_if("is_visit").alias("visits"), F.count_if("is_press").alias("presses"))


def assign_segments(customers: DataFrame, segments: int = 5) -> DataFrame:
    """Adds ``segment``, from 1, to customers with their browsing counts.

    Profiles are logarithms of the counts, so that ten times as many clicks weigh the same
    for everybody. Customers of equal counts are one weighted point: they share a segment,
    and the clustering goes over different profiles, not over customers. Fewer different
    profiles than ``segments`` have a segment each.
    """
    profile = array_to_vector(F.array(*[F.log1p(c) for c in COUNTS]))
    points = customers.groupBy(*COUNTS).agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn("profile", profile).cache()
    try:
        different = points.limit(segments).count()
        if different < 2:
            return customers.withColumn("segment", F.lit(1))
        means = KMeans(k=different, featuresCol="profile", predictionCol="cluster", weightCol="weight", maxIter=100, tol=1e-6)
        best = min((means.copy({means.seed: start}).fit(points) for start in range(STARTS)), key=lambda model: model.summary.trainingCost)
    finally:
        points.unpersist()
    return best.transform(customers.withColumn("profile", profile)).select(
        *customers.columns, (F.col("cluster") + 1).cast("int").alias("segment"))


def publish_segments(messages: DataFrame, segments: int = 5, database: str | None = None) -> DataFrame:
    """The engagement job: publishes ``customer_segments`` and, per segment, ``segment_profiles``.

    Redelivered messages count once. The counts are written before they are clustered, as
    each start goes over them again. Returns the customers with their segment.
    """
    spark, prefix = messages.sparkSession, f"{database}." if database else ""
    use_utc(spark)
    counted = work_dir(spark, "browsing-counts", create=False)
    counts = browsing_counts(flatten_clickstream(deduplicate_messages(messages)))
    counts.write.parquet(counted)
    publish_table(assign_segments(spark.read.schema(counts.schema).parquet(counted), segments), f"{prefix}customer_segments")
    customers = spark.table(f"{prefix}customer_segments")
    publish_table(customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"avg_{c}") for c in COUNTS]), f"{prefix}segment_profiles")
    return customers


def run_publish_segments(spark: SparkSession, root: str) -> DataFrame:
    return publish_segments(read_table(spark, root, "click_messages"))
