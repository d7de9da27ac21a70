"""The KPI reconciliation can fail, and the interval extract holds rows."""

import datetime as dt
import os

from quayside.plans import retail


def test_reconciliation_reports_countries_that_do_not_add_up(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    checked = retail.run_kpi_country_reconciliation(spark, root)
    assert checked.where("not passed").isEmpty() and not checked.isEmpty()
    whole = retail._kpi_aggregates
    monkeypatch.setattr(retail, "_kpi_aggregates", lambda summary, keys, size: whole(
        summary.where("country = 'United Kingdom'") if keys else summary, keys, size))
    assert not retail.run_kpi_country_reconciliation(spark, root).where("not passed").isEmpty()


def test_interval_extract_holds_the_windows_of_its_minutes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    every = sorted(retail.run_kpis_by_time_batch(spark, root).collect())
    start = every[len(every) // 2].window_start
    want = [r for r in every if start <= r.window_start < start + dt.timedelta(minutes=10)]
    found = retail.run_kpi_interval_extract(spark, root, start=start.replace(tzinfo=dt.timezone.utc))
    assert want and sorted(found.collect()) == want
