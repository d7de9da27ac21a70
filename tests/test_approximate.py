"""Approximate queries stay within their error bounds against exact computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import bookings as B
from quayside.plans import clickstream as C
from quayside.plans import retail as R


def _rank_ok(values, q, v, tolerance):
    ordered = sorted(values)
    n = len(ordered)
    exact = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return bool(ranks) and min(abs(k - exact) for k in ranks) <= tolerance * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_active_user_estimates_within_three_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    estimate = {r.event_date: (r.events, r.estimated_users) for r in C.run_approx_daily_active_users(spark, root).collect()}
    exact = {r.event_date: (r.events, r.users) for r in C.run_daily_active_users(spark, root).collect()}
    assert estimate.keys() == exact.keys()
    for day, (events, users) in exact.items():
        assert estimate[day][0] == events
        assert abs(estimate[day][1] - users) <= 0.03 * users


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_quantiles_are_values_within_one_percent_of_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fares = {}
    typed = B.load_typed_bookings(spark, root).where("trip_fare IS NOT NULL AND pickup_timestamp IS NOT NULL")
    for r in typed.select(F.trunc("trip_date", "month").alias("m"), F.col("trip_fare").cast("double").alias("f")).collect():
        fares.setdefault(r.m, []).append(r.f)
    for r in B.run_fare_quantiles(spark, root).collect():
        assert r.bookings == len(fares[r.month])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(fares[r.month], q, v, 0.01)
    items = {}
    summary = R.deduplicated_summary(spark.read.parquet(os.path.join(root, "invoice_messages.parquet")))
    for r in summary.where("timestamp IS NOT NULL AND total_items IS NOT NULL").select(
            F.to_date("timestamp").alias("d"), "total_items").collect():
        items.setdefault(r.d, []).append(r.total_items)
    for r in R.run_basket_quantiles(spark, root).collect():
        assert r.invoices == len(items[r.sale_date])
        for q, v in [(0.5, r.p50), (0.95, r.p95)]:
            assert _rank_ok(items[r.sale_date], q, v, 0.01)
