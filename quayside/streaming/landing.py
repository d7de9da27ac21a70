"""Landing a clickstream topic as JSON-lines files, and flattening landed files as
they commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.clickstream import flatten_clickstream
from quayside.schemas import LANDED_MESSAGE
from quayside.sources.topics import kafka_stream
from quayside.streaming.supervise import file_sink, supervise


def land_messages(messages: DataFrame, landing_dir: str, checkpoint: str, trigger: str | None = None,
                  name: str | None = "land_clickstream") -> StreamingQuery:
    """Appends every message's key and value, unparsed, to ``landing_dir``.

    Topic, partition, offset and broker time are not kept. Each trigger's files
    become visible through the sink's commit log only when the trigger commits; a
    restart with the same checkpoint replays an uncommitted trigger exactly once.
    """
    return file_sink(messages.select("key", "value"), "json", landing_dir, checkpoint, trigger, name)


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The committed files of a landing folder, as a stream of key and value."""
    reader = spark.readStream.schema(LANDED_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_dir)


def flatten_landed_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                          trigger: str | None = None, max_files_per_trigger: int | None = None,
                          name: str | None = "flatten_clickstream") -> StreamingQuery:
    """Flattens landed messages as their files commit and appends them to the
    clickstream table folder (Parquet)."""
    flat = flatten_clickstream(landed_stream(spark, landing_dir, max_files_per_trigger))
    return file_sink(flat, "parquet", table_dir, checkpoint, trigger, name)


def land_topic(spark: SparkSession, servers: str, topic: str, landing_dir: str, checkpoint: str,
               trigger: str | None = None, starting_offsets: str = "earliest") -> None:
    """The landing job on a Kafka topic: replays it from the first offset (a restart
    continues from the checkpoint instead) and runs until stopped."""
    messages = kafka_stream(spark, servers, topic, starting_offsets)
    supervise([land_messages(messages, landing_dir, checkpoint, trigger)])


def main(argv: list[str] | None = None) -> None:
    """``python -m quayside.streaming.landing SERVERS TOPIC LANDING_DIR CHECKPOINT``"""
    import argparse

    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(description="Land a clickstream topic as JSON-lines files.")
    parser.add_argument("servers")
    parser.add_argument("topic")
    parser.add_argument("landing_dir")
    parser.add_argument("checkpoint")
    parser.add_argument("--trigger", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("land-clickstream").getOrCreate()
    land_topic(spark, args.servers, args.topic, args.landing_dir, args.checkpoint, args.trigger)


if __name__ == "__main__":
    main()
