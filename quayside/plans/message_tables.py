"""Jobs that turn message topics into catalog tables: clean clickstream, invoices and their lines.

Each message is parsed once into an intermediate table, which feeds the clean tables and
the table of unusable messages alike.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import normalised
from quayside.functions.time import parse_event_time
from quayside.operators.dedup import earliest_copy
from quayside.plans.clickstream import flatten_clickstream, unusable_reason
from quayside.plans.retail import SUMMARY_COLUMNS, invoice_sign, invoice_summary, parse_invoices
from quayside.schemas import INVOICE_TOTAL, LANDED_MESSAGE
from quayside.session import build_session, use_utc, work_dir
from quayside.sources.catalog import publish_table
from quayside.sources.files import read_json_lines
from quayside.sources.tables import read_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name, create=False)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_clickstream(spark: SparkSession, landing_dir: str, database: str | None = None) -> DataFrame:
    """Publishes the landed clickstream as the table ``clean_clicks`` and returns it.

    Only committed files of the landing folder are read, and messages of equal key and value
    count once. Flags become booleans (null unless yes or no), times timestamps with their
    date. Messages that cannot be used go to ``rejected_clicks`` with key, value and the
    first reason that applies. Both tables are replaced.
    """
    use_utc(spark)
    prefix = f"{database}." if database else ""
    messages = read_json_lines(spark, landing_dir, LANDED_MESSAGE).select("key", "value").distinct()
    flat = flatten_clickstream(messages, keep=("key", "value"), with_validity=True)
    judged = _stored(flat.withColumn("reason", unusable_reason()).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))), "judged-clicks")

    def flag(name: str):
        said = normalised(name)
        return F.when(said == "yes", True).when(said == "no", False).alias(name)

    time = parse_event_time("timestamp")
    publish_table(judged.where("reason IS NOT NULL").select("key", "value", "reason"), f"{prefix}rejected_clicks")
    publish_table(judged.where("reason IS NULL").select(
        "customer_id", "app_version", normalised("OS_version").alias("os"), "lat", "lon", "page_id", "button_id",
        *map(flag, ("is_button_click", "is_page_view", "is_scroll_up", "is_scroll_down")),
        time.alias("event_time"), F.to_date(time).alias("event_date")), f"{prefix}clean_clicks")
    return spark.table(f"{prefix}clean_clicks")


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per item, numbered from 1 in the invoice's order, with its signed amount.

    A null item keeps its number. Amounts add up to the invoice's ``total_cost``.
    """
    items = invoices.select("invoice_no", invoice_sign("type").alias("sign"), F.posexplode("items").alias("place", "item"))
    return items.select("invoice_no", (F.col("place") + 1).alias("line_no"), "item.*", "sign").withColumn(
        "line_amount", (F.col("quantity") * F.col("unit_price") * F.col("sign")).cast(INVOICE_TOTAL)).drop("sign")


def load_invoice_tables(messages: DataFrame, database: str | None = None) -> DataFrame:
    """Publishes the invoice topic as ``invoices`` and ``invoice_lines``, and returns the lines.

    Of redelivered messages the first to arrive counts, for both tables. Messages without an
    invoice number, unreadable ones included, go to ``rejected_invoices`` with their place in
    the topic. All three tables are replaced.
    """
    spark, prefix = messages.sparkSession, f"{database}." if database else ""
    use_utc(spark)
    place = ("topic", "partition", "offset")
    parsed = parse_invoices(messages.withColumnRenamed("timestamp", "arrival"), keep=(*place, "arrival", "value"))
    known = F.col("invoice_no").isNotNull()
    read = _stored(parsed.withColumn("value", F.when(~known, F.col("value"))), "read-invoices")
    publish_table(read.where(~known).select(*place, "value"), f"{prefix}rejected_invoices")
    chosen = _stored(earliest_copy(read.where(known).drop("value"), ["invoice_no"], ["arrival", "partition", "offset"]), "chosen-invoices")
    publish_table(invoice_summary(chosen).select(*SUMMARY_COLUMNS), f"{prefix}invoices")
    publish_table(invoice_lines(chosen), f"{prefix}invoice_lines")
    return spark.table(f"{prefix}invoice_lines")


def run_load_invoice_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    return load_invoice_tables(read_table(spark, root, "invoice_messages"), database)


def main(argv: list[str] | None = None) -> None:
    """``python -m quayside.plans.message_tables clicks|invoices FOLDER [--database db]``

    ``clicks`` takes a landing folder, ``invoices`` a Parquet folder of topic messages.
    """
    parser = argparse.ArgumentParser(description="Publish a message topic as catalog tables.")
    parser.add_argument("topic", choices=["clicks", "invoices"])
    parser.add_argument("folder")
    parser.add_argument("--database", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.topic == "clicks":
        refresh_clickstream(spark, args.folder, args.database)
    else:
        load_invoice_tables(spark.read.parquet(args.folder), args.database)


if __name__ == "__main__":
    main()
