"""Applying the booking change log to published catalog tables, in place and repeatably."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans.bookings import load_typed_bookings, typed_bookings
from quayside.plans.rides_jobs import publish_daily_bookings
from quayside.schemas import BOOKING_COLUMNS
from quayside.session import build_session, use_utc, work_dir
from quayside.sources.catalog import publish_table
from quayside.sources.tables import read_table

SEQUENCE = "last_change_seq"


def newest_changes(changes: DataFrame) -> DataFrame:
    """One row per booking: the 19 text columns of its record with the greatest ``change_seq``,
    and that number as ``last_change_seq``."""
    rest = [c for c in BOOKING_COLUMNS if c != "booking_id"]
    newest = changes.groupBy("booking_id").agg(F.max(F.struct(F.col("change_seq").cast("bigint").alias(SEQUENCE), *rest)).alias("newest"))
    return newest.select("booking_id", *[f"newest.{c}" for c in [*rest, SEQUENCE]])


def booking_corrections(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each column that a change record altered: its text before and after.

    A record is compared with the booking's version just before it: the record before, or
    the snapshot's row. Text counts as stored, and null differs from every text. A first
    version alters nothing, and a value that is changed back is a change again.
    """
    audited = [c for c in BOOKING_COLUMNS if c != "booking_id"]
    first = snapshot.select(*BOOKING_COLUMNS).dropDuplicates(["booking_id"]).select(
        "booking_id", F.lit(None).cast("bigint").alias("change_seq"), F.lit(None).cast("timestamp").alias("updated_at"), F.struct(*audited).alias("new"))
    later = changes.select("booking_id", F.col("change_seq").cast("bigint").alias("change_seq"), "updated_at", F.struct(*audited).alias("new"))
    order = Window.partitionBy("booking_id").orderBy(F.col("change_seq").asc_nulls_first())
    steps = first.unionByName(later).withColumn("old", F.lag("new").over(order)).where(F.col("old").isNotNull())
    compared = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                         for c in audited])
    return steps.select("booking_id", "change_seq", "updated_at", F.inline(compared)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))


def replace_rows(spark: SparkSession, table: str, rows: DataFrame, key: str) -> None:
    """Puts ``rows`` into the catalog table ``table`` in place of those with the same ``key``.

    The table keeps its columns and types. The new content is written beside it first, so
    that the table is never read while it is overwritten. Few new rows are sent to the
    table's tasks; only many of them make the table itself move.
    """
    current = spark.table(table)
    fresh = rows.select(*[F.col(f.name).cast(f.dataType) for f in current.schema.fields])
    staged = work_dir(spark, "merged", create=False)
    current.join(rows.select(key), key, "left_anti").select(*current.columns).unionByName(fresh).write.parquet(staged)
    spark.read.schema(current.schema).parquet(staged).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def merge_into_bookings_table(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Merges change records into a table of booking texts (19 columns and ``last_change_seq``).

    The newest version of each booking wins, the published row included, so the same or
    older changes change nothing. A table that was never merged gets the column
    ``last_change_seq``. Returns the table.
    """
    if SEQUENCE not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({SEQUENCE} BIGINT)")
    applied = spark.table(table).select("booking_id", F.col(SEQUENCE).alias("applied"))
    fresh = newest_changes(changes).join(applied, "booking_id", "left").where(
        F.col("applied").isNull() | (F.col(SEQUENCE) > F.col("applied"))).drop("applied")
    kept = work_dir(spark, "fresh-changes", create=False)
    fresh.write.parquet(kept)
    replace_rows(spark, table, spark.read.schema(fresh.schema).parquet(kept), "booking_id")
    return spark.table(table)


def publish_booking_changes(spark: SparkSession, changes: DataFrame, csv_dir: str, database: str | None = None) -> DataFrame:
    """The change job: brings the published tables ``bookings`` and ``daily_bookings`` up to date.

    Per booking the record with the greatest ``change_seq`` replaces the published row or
    adds one, typed like the rest of the table (bad values become null). The sequence number
    applied to each booking is kept in the table ``booking_changes_applied``, so a repeated
    or older batch changes nothing. It is written last: a job that stopped half-way is simply
    run again. Daily bookings are then recounted from the table, and their CSV folder
    ``csv_dir`` is replaced. Returns the bookings table.
    """
    use_utc(spark)
    prefix = f"{database}." if database else ""
    bookings, applied = f"{prefix}bookings", f"{prefix}booking_changes_applied"
    fresh = newest_changes(changes)
    if spark.catalog.tableExists(applied):
        known = spark.table(applied).withColumnRenamed(SEQUENCE, "applied")
        fresh = fresh.join(known, "booking_id", "left").where(
            F.col("applied").isNull() | (F.col(SEQUENCE) > F.col("applied"))).drop("applied")
    kept = work_dir(spark, "fresh-changes", create=False)
    fresh.write.parquet(kept)
    fresh = spark.read.schema(fresh.schema).parquet(kept)
    replace_rows(spark, bookings, typed_bookings(fresh), "booking_id")
    publish_daily_bookings(spark.table(bookings), csv_dir, f"{prefix}daily_bookings")
    if spark.catalog.tableExists(applied):
        replace_rows(spark, applied, fresh.select("booking_id", SEQUENCE), "booking_id")
    else:
        publish_table(fresh.select("booking_id", SEQUENCE), applied)
    return spark.table(bookings)


def publish_snapshot(typed: DataFrame, csv_dir: str, database: str | None = None) -> None:
    """Publishes a full snapshot as ``bookings`` and ``daily_bookings``; changes applied earlier no longer count."""
    spark, prefix = typed.sparkSession, f"{database}." if database else ""
    publish_table(typed, f"{prefix}bookings")
    publish_daily_bookings(spark.table(f"{prefix}bookings"), csv_dir, f"{prefix}daily_bookings")
    spark.sql(f"DROP TABLE IF EXISTS {prefix}booking_changes_applied")


def run_publish_booking_changes(spark: SparkSession, root: str, csv_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Publishes the bookings under ``root``, then applies the change log to them."""
    csv_dir = csv_dir or work_dir(spark, "daily-bookings", create=False)
    publish_snapshot(load_typed_bookings(spark, root), csv_dir, database)
    return publish_booking_changes(spark, read_table(spark, root, "booking_updates"), csv_dir, database)


def run_booking_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What the change log corrected in the bookings under ``root``, column by column."""
    use_utc(spark)
    return booking_corrections(read_table(spark, root, "bookings"), read_table(spark, root, "booking_updates"))


def run_merge_booking_versions(spark: SparkSession, root: str, table: str = "booking_versions") -> DataFrame:
    """Publishes the bookings under ``root`` as text, one row each, then merges the change log into the table."""
    use_utc(spark)
    snapshot = read_table(spark, root, "bookings").select(*BOOKING_COLUMNS).dropDuplicates(["booking_id"])
    publish_table(snapshot.withColumn(SEQUENCE, F.lit(None).cast("bigint")), table)
    return merge_into_bookings_table(spark, table, read_table(spark, root, "booking_updates"))


def main(argv: list[str] | None = None) -> None:
    """``python -m quayside.plans.booking_changes CHANGES_PARQUET DAILY_CSV_DIR [--database db]``"""
    parser = argparse.ArgumentParser(description="Apply booking change records to the published bookings table.")
    parser.add_argument("changes")
    parser.add_argument("csv_dir")
    parser.add_argument("--database", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    publish_booking_changes(spark, spark.read.parquet(args.changes), args.csv_dir, args.database)


if __name__ == "__main__":
    main()
