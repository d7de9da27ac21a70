"""Sales projections and customer segments keep their error bounds; unserved presses are reported once."""

import bisect
import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.plans import retail, segments

DAY = dt.date(2022, 2, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_projection_beats_its_error_bound(spark, data_dir, folder):
    rows = retail.deduplicated_summary(spark.read.parquet(f"{data_dir}/{folder}/invoice_messages.parquet")).where(
        "timestamp is not null and country is not null and total_cost is not null").toPandas()
    got = retail.run_sales_projection(spark, os.path.join(data_dir, folder), DAY).toPandas()
    day = dt.datetime.combine(DAY, dt.time())
    before = rows[rows.timestamp < day]
    assert len(got) == 24 * before.country.nunique() == len(got.drop_duplicates(["country", "hour"]))
    sold = rows[(rows.timestamp >= day) & (rows.timestamp < day + dt.timedelta(days=1))]
    actual = sold.groupby(["country", sold.timestamp.dt.hour]).total_cost.sum().to_dict()
    assert all(r.actual_sales == actual.get((r.country, r.hour), 0) for r in got.itertuples())
    flat = got.country.map(before.groupby("country").total_cost.sum()).astype(float) / 144
    actual_sales = got.actual_sales.astype(float)
    error, bound = [np.sqrt(((p - actual_sales) ** 2).mean()) for p in (got.projected_sales, flat)]
    assert error <= 1.2 * bound


def test_projection_uses_earlier_days_only(spark, data_dir):
    summary = retail.deduplicated_summary(spark.read.parquet(f"{data_dir}/sf0.01/invoice_messages.parquet"))
    def projected(rows):
        return {(r.country, r.hour): r.projected_sales for r in retail.sales_projection(rows, DAY).collect()}
    assert projected(summary) == pytest.approx(projected(summary.where(F.col("timestamp") < F.lit(DAY))))
    later = retail.sales_projection(summary, dt.date(2022, 3, 1)).agg(F.sum("actual_sales"), F.count("projected_sales")).first()
    assert later[0] == 0 and later[1] > 0
    assert retail.sales_projection(summary, dt.date(2022, 1, 1)).isEmpty()


def _spread(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_near_the_smallest_spread(spark, data_dir, folder):
    found = segments.run_publish_segments(spark, os.path.join(data_dir, folder)).toPandas()
    assert found.customer_id.is_unique and set(found.segment) <= set(range(1, 6))
    assert found.groupby(segments.COUNTS).segment.nunique().max() == 1
    points, r, least = np.log1p(found[segments.COUNTS].to_numpy(float)), np.random.default_rng(0), np.inf
    for _ in range(60):
        centres = points[r.choice(len(points), 5, replace=False)]
        for _ in range(40):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(5)])
        least = min(least, _spread(points, groups))
    assert _spread(points, found.segment.to_numpy()) <= 1.1 * least
    described = spark.table("segment_profiles").toPandas()
    assert described.customers.sum() == len(found) and len(described) == found.segment.nunique()


def test_few_customers_have_fewer_segments(spark):
    rows = spark.createDataFrame([(i, i % 2, 0, 0, 0, 0) for i in range(6)], "customer_id int, " + ", ".join(f"{c} bigint" for c in segments.COUNTS))
    assert segments.assign_segments(rows).select("segment").distinct().count() == 2
    assert {r.segment for r in segments.assign_segments(rows.where("page_views = 1")).collect()} == {1}
    assert segments.assign_segments(rows.limit(0)).isEmpty()


def _press(offset, customer, minute, second=0):
    """A made-up press of Book Now."""
    at = dt.datetime(2022, 1, 1) + dt.timedelta(minutes=minute, seconds=second)
    body = {"customer_id": customer, "button_id": "fcba68aa-1231-11eb-adc1-0242ac120002", "is_button_click": "Yes", "timestamp": str(at)}
    return "clicks", 0, offset, at, str(customer), json.dumps(body)
