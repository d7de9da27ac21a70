"""Round trips through CSV, JDBC (embedded Derby, no server) and catalog tables.

The rows are made up for the tests.
"""

import os
import tempfile
import time

from pyspark.sql import functions as F

from quayside.plans import warehouse as W
from quayside.plans.bookings import typed_bookings
from quayside.plans.booking_changes import merge_into_bookings_table
from quayside.plans.warehouse_jobs import export_star_csv, load_star, load_warehouse_tables
from quayside.schemas import ATM_TRANSACTIONS, BOOKING_COLUMNS
from quayside.sources.files import read_csv_strings, read_csv_typed, write_csv
from tests.test_edge_cases import atm_row

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def fresh():
    return tempfile.mkdtemp(prefix="run-io-")


def _tricky_atm_rows(spark):
    rows = [atm_row(atm_location="Ærø, \"old\" town", message_text="line one\nline two", card_type=""),
            atm_row(atm_streetname="  spaced  ", card_type=None, atm_zipcode=None),
            atm_row(atm_location="Réunion", transaction_amount=None), atm_row()]
    return spark.createDataFrame(rows, ATM_TRANSACTIONS)


def test_csv_round_trip_keeps_text(spark):
    df = _tricky_atm_rows(spark)
    path = os.path.join(fresh(), "extract")
    write_csv(df.repartition(3), path)
    back = read_csv_typed(spark, path, ATM_TRANSACTIONS, line_breaks_in_fields=True)
    def norm(rows):
        return sorted(tuple("" if v is None and isinstance(v, (str, type(None))) and i in text else v
                            for i, v in enumerate(r)) for r in rows)
    text = {i for i, f in enumerate(ATM_TRANSACTIONS.fields) if f.dataType.simpleString() == "string"}
    assert norm(back.collect()) == norm(df.collect())


def test_bad_fields_read_as_null_without_failing(spark):
    path = os.path.join(fresh(), "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("2017,January,x,Sunday,1" + ",a" * 29 + "\n")
    row = read_csv_typed(spark, path, ATM_TRANSACTIONS).collect()[0]
    assert row.year == 2017 and row.day is None and row.atm_street_number is None and row.atm_id == "a"


def test_star_export_and_warehouse_load(spark):
    tx = _tricky_atm_rows(spark)
    star = W.build_star(tx)
    root = fresh()
    report = {r.table_name: r for r in export_star_csv(star, root).collect()}
    assert all(r.same_rows and r.rows_written == r.rows_read for r in report.values())
    assert report["fact_atm_trans"].rows_written == 4
    again = {r.table_name: r.rows_written for r in export_star_csv(star, root, single_file=True).collect()}
    assert again == {k: v.rows_written for k, v in report.items()}
    assert len([p for p in os.listdir(os.path.join(root, "dim_date")) if p.startswith("part-")]) == 1
    loaded = {r.table_name: (r.column_count, r.row_count) for r in load_warehouse_tables(spark, root).collect()}
    assert loaded["dim_location"] == (7, star.dim_location.count())
    assert loaded["fact_atm_trans"] == (16, 4)
    assert spark.table("fact_atm_trans").schema == star.fact_atm_trans.select(
        *spark.table("fact_atm_trans").columns).schema


def test_star_load_job_keys_agree_across_tables(spark):
    extract = os.path.join(fresh(), "extract")
    write_csv(_tricky_atm_rows(spark), extract)
    out = fresh()
    counts = {r.table_name: r.row_count for r in load_star(spark, extract, out, line_breaks_in_fields=True).collect()}
    assert counts["fact_atm_trans"] == 4
    fact = spark.read.parquet(os.path.join(out, "fact_atm_trans"))
    for dim, key, fk in [("dim_atm", "atm_id", "atm_id"), ("dim_location", "location_id", "weather_loc_id"),
                         ("dim_date", "date_id", "date_id"), ("dim_card_type", "card_type_id", "card_type_id")]:
        keys = spark.read.parquet(os.path.join(out, dim)).select(F.col(key).alias("k"))
        assert fact.join(keys, fact[fk] == keys["k"], "left_anti").count() == 0
    report = spark.read.parquet(os.path.join(out, "star_reconciliation"))
    assert report.where(~F.col("passed")).count() == 0


def _booking_rows(n):
    return [tuple({"booking_id": f"BK{i:012d}", "customer_id": str(i % 3), "cab_color": "Black, \"big\"",
                   "pickup_timestamp": f"2022-01-{1 + i % 9:02d} 10:00:00"}.get(c) for c in BOOKING_COLUMNS)
            for i in range(n)]


def test_merge_into_published_table_in_place(spark):
    cols = ", ".join(f"{c} string" for c in BOOKING_COLUMNS)
    spark.createDataFrame(_booking_rows(4), cols).write.mode("overwrite").saveAsTable("bookings_text")
    change = spark.createDataFrame([(7, None, *_booking_rows(1)[0][:12], "9.00", *_booking_rows(1)[0][13:])],
                                   f"change_seq long, updated_at timestamp, {cols}")
    first = sorted(merge_into_bookings_table(spark, "bookings_text", change).collect(), key=repr)
    second = sorted(merge_into_bookings_table(spark, "bookings_text", change).collect(), key=repr)
    assert first == second and len(first) == 4
    assert [r.tip_amount for r in first if r.last_change_seq == 7] == ["9.00"]


def test_quarantine_and_late_tables_are_written(spark):
    import datetime as dt
    from quayside.plans.clickstream import store_validated
    from quayside.plans.retail import store_late_invoices
    from tests.streams import invoice_message
    base = dt.datetime(2022, 1, 1, 10)
    clicks = spark.createDataFrame(
        [("c", 0, 0, base, None, '{"customer_id": 1, "timestamp": "2022-01-01 10:00:00"}'),
         ("c", 0, 1, base, None, "yes")],
        "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    valid_path = os.path.join(fresh(), "valid")
    quarantined = store_validated(clicks, valid_path, "click_quarantine").collect()
    assert [(r.offset, r.reason) for r in quarantined] == [(1, "not_json")]
    assert spark.read.parquet(valid_path).count() == 1
    rows = [invoice_message(0, base, base), invoice_message(1, base + dt.timedelta(minutes=5), base),
            invoice_message(2, base + dt.timedelta(minutes=2), base + dt.timedelta(seconds=1))]
    late = store_late_invoices(spark.createDataFrame([r[:4] + r[4:] for r in rows],
                                                     clicks.schema), "late_invoices").collect()
    assert [(r.offset, r.lateness_seconds) for r in late] == [(2, 180)]


def test_publish_over_a_folder_left_by_an_earlier_session(spark):
    from quayside.sources.catalog import create_table, publish_table
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    for name in ("left_behind", "left_behind_typed"):
        os.makedirs(os.path.join(warehouse, name), exist_ok=True)
        with open(os.path.join(warehouse, name, "part-old.txt"), "w") as f:
            f.write("from an earlier session\n")
    df = spark.createDataFrame([(1,), (2,)], "a int")
    publish_table(df, "left_behind")
    publish_table(df.union(df), "left_behind")
    assert spark.sql("SELECT count(*) FROM left_behind").first()[0] == 4
    create_table(spark, "left_behind_typed", "a INT")
    df.write.insertInto("left_behind_typed", overwrite=True)
    assert spark.table("left_behind_typed").count() == 2
    assert os.path.exists(os.path.join(warehouse, "left_behind", "part-old.txt"))


def test_a_large_csv_file_is_read_in_parts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(spark.range(200_000).selectExpr("id", "repeat('x', 20) AS text"), path, single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        read = read_csv_strings(spark, path, ["id", "text"])
        assert read.rdd.getNumPartitions() > 1 and read.count() == 200_000
        assert read_csv_strings(spark, path, ["id", "text"], line_breaks_in_fields=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
