"""Presses of Book Now that no ride followed, reported while the stream runs."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.bookings import typed_rows
from quayside.plans.clickstream import flatten_clickstream, with_actions
from quayside.schemas import BOOKING_COLUMNS
from quayside.session import use_utc
from quayside.sources.topics import kafka_stream
from quayside.streaming.supervise import file_sink, supervise


def unserved_presses(messages: DataFrame, bookings: DataFrame, within_minutes: int = 60, lateness: str = "0 seconds") -> DataFrame:
    """``customer_id, press_time`` of each press without a pickup of its customer within ``within_minutes``.

    ``messages`` is a stream of click messages, ``bookings`` one of extract rows. A press is
    reported once both streams are more than ``within_minutes`` and ``lateness`` past it;
    until then it is kept as state, as are the pickups that may still serve one. Repeated
    messages and bookings change nothing; rows without a customer or time are left out.

    Time is cut into slots of four times ``within_minutes``, and a pickup stands in each slot
    that may hold a press it serves, at most two. So a press meets the pickups near it only,
    and the many rides of one busy customer are dealt over all tasks.
    """
    within = within_minutes * 60
    length = max(4 * within, 60)
    clicks = with_actions(flatten_clickstream(messages))
    presses = clicks.where(F.col("is_press") & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "customer_id", F.col("event_time").alias("press_time")).withWatermark("press_time", lateness).dropDuplicates(
        ["customer_id", "press_time"]).withColumn("slot", F.floor(F.unix_seconds("press_time") / length))
    pickups = typed_rows(bookings).where(F.col("customer_id").isNotNull() & F.col("pickup_timestamp").isNotNull()).select(
        F.col("customer_id").alias("rider_id"), F.col("pickup_timestamp").alias("pickup_time")).withWatermark("pickup_time", lateness)
    slots = [F.floor((F.unix_seconds("pickup_time") - before) / length) for before in (0, within)]
    pickups = pickups.withColumn("ride_slot", F.explode(F.array_distinct(F.array(*slots))))
    served = (F.col("customer_id") == F.col("rider_id")) & (F.col("slot") == F.col("ride_slot")) & (F.col("pickup_time") >= F.col("press_time")) & (
        F.col("pickup_time") <= F.col("press_time") + F.expr(f"INTERVAL {within_minutes} MINUTES"))
    return presses.join(pickups, served, "left").where(F.col("rider_id").isNull()).select("customer_id", "press_time")


def report_unserved_presses(messages: DataFrame, bookings: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "1 minute",
                            within_minutes: int = 60, lateness: str = "0 seconds", state_partitions: int | None = None) -> StreamingQuery:
    """Appends each unserved press once to ``out_dir`` (Parquet), also over restarts from ``checkpoint``."""
    use_utc(messages.sparkSession)
    return file_sink(unserved_presses(messages, bookings, within_minutes, lateness), "parquet", out_dir, checkpoint, trigger,
                     "unserved_presses", state_partitions=state_partitions)


def main(argv: list[str] | None = None) -> None:
    """``python -m quayside.streaming.unserved SERVERS TOPIC BOOKINGS_CSV_DIR OUT_DIR CHECKPOINT [--lateness "10 minutes"]``"""
    parser = argparse.ArgumentParser(description="Report presses of Book Now that no ride followed.")
    for name in ("servers", "topic", "bookings_dir", "out_dir", "checkpoint"):
        parser.add_argument(name)
    parser.add_argument("--lateness", default="10 minutes")
    parser.add_argument("--trigger", default="1 minute")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("unserved-presses").getOrCreate()
    bookings = spark.readStream.schema(", ".join(f"{c} string" for c in BOOKING_COLUMNS)).csv(args.bookings_dir)
    messages = kafka_stream(spark, args.servers, args.topic)
    supervise([report_unserved_presses(messages, bookings, args.out_dir, args.checkpoint, args.trigger, lateness=args.lateness)])


if __name__ == "__main__":
    main()
