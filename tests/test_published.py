"""Jobs that store their result return what a reader of the stored data finds."""

import os

from quayside.plans import booking_changes, bookings, clickstream, retail
from quayside.schemas import CLICKSTREAM
from quayside.sources.files import read_csv_typed
from quayside.sources.tables import read_table


def rows(df):
    return sorted(df.collect(), key=repr)


def test_every_message_is_either_valid_or_quarantined(spark, data_dir, tmp_path):
    root, folder = os.path.join(data_dir, "sf0.001"), f"file://{tmp_path}/valid"
    clickstream.run_store_validated(spark, root, folder)
    stored, valid = spark.table("clickstream_quarantine"), spark.read.schema(CLICKSTREAM).parquet(folder)
    assert rows(stored) == rows(clickstream.run_clickstream_quarantine(spark, root)) and not stored.isEmpty()
    assert stored.count() + valid.count() == clickstream.load_clickstream(spark, root).count()


def test_late_invoices_are_kept_in_a_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    retail.run_store_late_invoices(spark, root)
    stored = rows(spark.table("late_invoices"))
    assert stored and stored == rows(retail.run_late_invoices(spark, root))


def test_booking_changes_keep_the_published_tables_in_step(spark, data_dir, tmp_path):
    root, folder = os.path.join(data_dir, "sf0.001"), f"file://{tmp_path}/daily"
    spark.sql("CREATE DATABASE IF NOT EXISTS changed_rides")
    changes = read_table(spark, root, "booking_updates").cache()
    once = rows(booking_changes.run_publish_booking_changes(spark, root, folder, "changed_rides"))
    schema = spark.table("changed_rides.bookings").schema
    assert schema == bookings.load_typed_bookings(spark, root).schema and len(schema) == 20
    assert once == rows(booking_changes.publish_booking_changes(spark, changes, folder, "changed_rides"))

    booking_changes.publish_snapshot(bookings.load_typed_bookings(spark, root), folder, "changed_rides")
    middle = changes.approxQuantile("change_seq", [0.5], 0.01)[0]
    for part in (changes.where(f"change_seq <= {middle}"), changes.where(f"change_seq > {middle}"), changes.where(f"change_seq <= {middle}")):
        booking_changes.publish_booking_changes(spark, part, folder, "changed_rides")
    assert rows(spark.table("changed_rides.bookings")) == once
    daily = spark.table("changed_rides.daily_bookings")
    assert rows(daily) == rows(bookings.daily_bookings(spark.table("changed_rides.bookings"))) == rows(read_csv_typed(spark, folder, daily.schema))
    assert sum(r.total_bookings for r in daily.collect()) == len(once)


def test_merged_booking_texts_equal_the_computed_ones(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert rows(booking_changes.run_merge_booking_versions(spark, root)) == rows(bookings.run_bookings_upsert(spark, root))
