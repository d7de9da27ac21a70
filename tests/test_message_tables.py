"""Jobs that keep published tables in step with topics and later extracts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quayside.operators.asof import with_last_event
from quayside.plans import clickstream, message_tables, retail, warehouse
from quayside.plans.warehouse_jobs import append_star, load_star
from quayside.sources.files import write_json_lines
from quayside.sources.tables import read_table

START = dt.datetime(2022, 3, 1, 12)


def rows(df):
    return sorted(df.collect(), key=repr)


def test_clean_and_rejected_clicks_are_all_distinct_messages(spark, data_dir, tmp_path):
    messages = read_table(spark, os.path.join(data_dir, "sf0.001"), "click_messages").select("key", "value")
    for copies, folder in ((messages, "once"), (messages.union(messages), "twice")):
        write_json_lines(copies, f"file://{tmp_path}/{folder}")
    first = rows(message_tables.refresh_clickstream(spark, f"file://{tmp_path}/once"))
    assert len(first) + spark.table("rejected_clicks").count() == messages.distinct().count()
    assert rows(message_tables.refresh_clickstream(spark, f"file://{tmp_path}/twice")) == first


def test_invoice_lines_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    lines = message_tables.run_load_invoice_tables(spark, root)
    sums = lines.groupBy("invoice_no").agg(F.sum("line_amount").alias("total"))
    joined = spark.table("invoices").where("total_cost IS NOT NULL").join(sums, "invoice_no")
    assert joined.count() > 0 and joined.where("total != total_cost").isEmpty()
    assert rows(spark.table("invoices")) == rows(retail.run_invoice_dedup(spark, root))
    messages = read_table(spark, root, "invoice_messages")
    assert spark.table("rejected_invoices").count() == retail.parse_invoices(messages).where("invoice_no IS NULL").count()


def test_a_null_item_keeps_its_line_number(spark):
    # An invoice made up for the test.
    body = '{"invoice_no": 1, "type": "RETURN", "items": [null, {"SKU": "a", "unit_price": 1.5, "quantity": 2}]}'
    lines = message_tables.invoice_lines(retail.parse_invoices(spark.createDataFrame([(body,)], "value string")))
    assert [(r.line_no, r.SKU, r.line_amount and str(r.line_amount)) for r in lines.orderBy("line_no").collect()] == [(1, None, None), (2, "a", "-3.0000")]


def test_appending_leaves_the_stored_star_alone(spark, data_dir, tmp_path):
    tx, root = warehouse.load_transactions(spark, os.path.join(data_dir, "sf0.001")), f"file://{tmp_path}/star"
    early = tx.where("month = 'January'")
    load_star(spark, early, root)
    tables = ["dim_location", "dim_card_type", "dim_date", "dim_atm", "fact_atm_trans"]
    before = {name: set(spark.read.parquet(f"{root}/{name}").collect()) for name in tables}
    fact = append_star(spark, tx.where("month != 'January'"), root)
    assert all(before[name] <= set(spark.read.parquet(f"{root}/{name}").collect()) for name in tables)
    assert fact.count() == tx.count()
    checks = spark.read.parquet(f"{root}/star_append_checks").collect()
    assert len(checks) == 7 and all(check.passed for check in checks)


def test_a_large_basket_gives_all_pairs(spark):
    skus = [f"s{i:04}" for i in range(700)]
    items = [{"SKU": sku, "quantity": 1} for sku in [*skus, skus[0], None]]
    bodies = [json.dumps({"invoice_no": n, "type": kind, "items": some}) for n, kind, some in ((1, "ORDER", items), (2, "ORDER", items[:2]), (3, "RETURN", items))]
    pairs = retail.products_bought_together(retail.parse_invoices(spark.createDataFrame([(b,) for b in bodies], "value string")))
    assert pairs.count() == 700 * 699 // 2
    assert tuple(pairs.where("sku_a = 's0000' AND sku_b = 's0001'").first()) == ("s0000", "s0001", 2, 2, 2, 1.0)


def test_last_event_of_a_busy_key_is_found_over_many_tasks(spark):
    events = spark.range(20_000).select((F.col("id") % 2).alias("who"), F.timestamp_seconds(1_000_000 + F.col("id") * 30).alias("pressed"))
    asked = spark.createDataFrame([(0, 1_000_000), (0, 999_999), (1, 1_000_000), (0, 1_000_061), (1, 9_000_000), (None, 9_000_000), (0, None), (7, 9_000_000)],
                                  "who long, second long").withColumn("at", F.timestamp_seconds("second"))
    found = with_last_event(asked, events, "who", "at", "pressed", "last")
    assert sorted(((r.who, r.second, r.last and int(r.last.timestamp())) for r in found.collect()), key=repr) == sorted(
        [(0, 1_000_000, 1_000_000), (0, 999_999, None), (1, 1_000_000, None), (0, 1_000_061, 1_000_060), (1, 9_000_000, 1_000_000 + 19_999 * 30),
         (None, 9_000_000, None), (0, None, None), (7, 9_000_000, None)], key=repr)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "__slot" in plan and "CartesianProduct" not in plan


def _click(offset, customer, minute, page=clickstream.BOOKING_PAGE, button=None):
    # A click message made up for the test.
    body = {"customer_id": customer, "page_id": page, "button_id": button, "is_page_view": "No" if button else "Yes",
            "is_button_click": "Yes" if button else "No", "timestamp": f"{START + dt.timedelta(minutes=minute):%Y-%m-%d %H:%M:%S}"}
    return ("clicks", 0, offset, START.replace(tzinfo=dt.timezone.utc), str(customer), json.dumps(body))


class _Reader:
    """Stands in for the stream reader of a session without the broker's connector."""

    def __init__(self, table):
        self.table, self.options = table, {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.table
