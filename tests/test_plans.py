"""Physical plan properties that matter at scale."""

import os

import pytest

from quayside.plans import bookings, clickstream, retail, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [
    bookings.run_daily_bookings, bookings.run_customer_ride_summary, clickstream.run_booking_conversion,
    clickstream.run_click_sessions, retail.run_kpis_by_time_batch, retail.run_sku_sales,
    warehouse.run_daily_volume, retail.run_invoice_summary,
])
def test_batch_plans_stay_in_the_jvm(spark, data_dir, run):
    text = plan(run(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_fact_numbering_never_uses_a_single_partition(spark, data_dir):
    fact = warehouse.run_fact_atm_trans(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(fact)
    assert "SinglePartition" not in text and "Window" not in text, text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(bookings.run_daily_bookings(spark, os.path.join(data_dir, "sf0.001")))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "booking_id" in read and "pickup_timestamp" in read and "trip_fare" not in read, read
    text = plan(warehouse.run_hourly_profile(spark, os.path.join(data_dir, "sf0.001")))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert read == "ReadSchema: struct<weekday:string,hour:int,transaction_amount:int>", read


def test_message_json_is_parsed_once(spark, data_dir):
    text = plan(clickstream.run_daily_active_users(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("from_json") == 1, text


def test_small_dimensions_are_broadcast_to_the_fact(spark, data_dir):
    tx = warehouse.load_transactions(spark, os.path.join(data_dir, "sf0.001"))
    star = warehouse.build_star(tx, with_trans_id=False)
    fact = star.fact_atm_trans
    fact.write.format("noop").mode("overwrite").save()
    text = plan(fact)
    assert text.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in text, text
