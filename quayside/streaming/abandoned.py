"""Customers who looked at the booking page and left without booking, reported as their sessions end."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.clickstream import flatten_clickstream, with_actions
from quayside.session import use_utc
from quayside.sources.topics import kafka_stream
from quayside.streaming.supervise import file_sink, supervise


def abandoned_bookings(messages: DataFrame, gap_minutes: int = 30, lateness: str = "0 seconds") -> DataFrame:
    """One row per closed session with a booking-page visit and no press of Book Now.

    A session is closed once the latest event of anyone is more than ``gap_minutes`` and
    ``lateness`` after its own last event; its state is then dropped, and events that come
    even later are ignored. Only times and flags are kept as state, so repeated messages
    change nothing. A session without a customer or time is none.
    """
    clicks = with_actions(flatten_clickstream(messages)).where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    # A window is closed at its end, so one more microsecond keeps an event exactly gap_minutes later inside.
    gap = f"{gap_minutes * 60 * 1_000_000 + 1} microseconds"
    sessions = clicks.withWatermark("event_time", lateness).groupBy("customer_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.max(F.when(F.col("is_visit"), F.col("event_time"))).alias("last_visit"), F.max("is_press").alias("pressed"))
    return sessions.where(F.col("last_visit").isNotNull() & ~F.col("pressed")).select(
        "customer_id", "session_start", "session_end", "last_visit")


def report_abandoned_bookings(messages: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "1 minute", gap_minutes: int = 30,
                              lateness: str = "0 seconds", state_partitions: int | None = None) -> StreamingQuery:
    """Appends each abandoned session once to ``out_dir`` (Parquet), also over restarts from ``checkpoint``."""
    use_utc(messages.sparkSession)
    return file_sink(abandoned_bookings(messages, gap_minutes, lateness), "parquet", out_dir, checkpoint, trigger,
                     "abandoned_bookings", state_partitions=state_partitions)


def main(argv: list[str] | None = None) -> None:
    """``python -m quayside.streaming.abandoned SERVERS TOPIC OUT_DIR CHECKPOINT [--lateness "10 minutes"]``"""
    parser = argparse.ArgumentParser(description="Report customers who left the booking page without booking.")
    parser.add_argument("servers")
    parser.add_argument("topic")
    parser.add_argument("out_dir")
    parser.add_argument("checkpoint")
    parser.add_argument("--lateness", default="10 minutes")
    parser.add_argument("--trigger", default="1 minute")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("abandoned-bookings").getOrCreate()
    messages = kafka_stream(spark, args.servers, args.topic)
    supervise([report_abandoned_bookings(messages, args.out_dir, args.checkpoint, args.trigger, lateness=args.lateness)])


if __name__ == "__main__":
    main()
