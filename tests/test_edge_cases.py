"""Small hand-built inputs for the semantic decisions of each job.

All rows here are made up for the tests, including the malformed JSON values.
"""

import datetime as dt
from decimal import Decimal

from quayside.functions.money import format_amount
from quayside.plans import bookings as B
from quayside.plans import clickstream as C
from quayside.plans import retail as R
from quayside.plans import warehouse as W
from quayside.schemas import ATM_TRANSACTIONS, BOOKING_COLUMNS


def atm_row(**over):
    base = dict(year=2017, month="January", day=1, weekday="Sunday", hour=0, atm_status="Active", atm_id="1",
                atm_manufacturer="M", atm_location="Town", atm_streetname="Street", atm_street_number=1,
                atm_zipcode=1000, atm_lat=55.0, atm_lon=10.0, currency="DKK", card_type="Card",
                transaction_amount=100, service="Withdrawal")
    base.update(over)
    return tuple(base.get(f.name) for f in ATM_TRANSACTIONS.fields)


def test_location_keys_are_stable_and_null_zip_resolves(spark):
    rows = [atm_row(atm_streetname="B"), atm_row(atm_streetname="A"), atm_row(atm_zipcode=None),
            atm_row(atm_streetname="A")]
    tx = spark.createDataFrame(rows, ATM_TRANSACTIONS)
    keys1 = {(r.streetname, r.zipcode): r.location_id for r in W.dim_location(tx.repartition(3)).collect()}
    keys2 = {(r.streetname, r.zipcode): r.location_id for r in W.dim_location(tx.coalesce(1)).collect()}
    assert keys1 == keys2
    assert keys1 == {("A", 1000): 1, ("B", 1000): 2, ("Street", None): 3}
    star = W.build_star(tx)
    fact = star.fact_atm_trans.collect()
    assert len(fact) == 4 and all(r.weather_loc_id is not None and r.atm_id is not None for r in fact)


def test_identical_transactions_get_distinct_ids_and_moved_atm_has_two_rows(spark):
    rows = [atm_row(), atm_row(), atm_row(atm_streetname="Elsewhere")]
    tx = spark.createDataFrame(rows, ATM_TRANSACTIONS)
    star = W.build_star(tx)
    assert sorted(r.trans_id for r in star.fact_atm_trans.collect()) == [1, 2, 3]
    assert star.dim_atm.count() == 2
    moved = W.moved_atms(tx, star.dim_location).collect()
    assert len(moved) == 1 and moved[0].addresses == 2 and moved[0].transactions == 3
    report = {r.check: r.passed for r in W.star_reconciliation(tx, star).collect()}
    assert all(report.values()) and len(report) == 15


def test_month_spellings_and_invalid_dates(spark):
    rows = [atm_row(month="January"), atm_row(month="Jan"), atm_row(month="February", day=30),
            atm_row(month="jAN", hour=5)]
    dates = {(r.month, r.day, r.hour): r.full_date_time
             for r in W.dim_date(spark.createDataFrame(rows, ATM_TRANSACTIONS)).collect()}
    assert dates[("January", 1, 0)] == dt.datetime(2017, 1, 1, 0, 0)
    assert dates[("Jan", 1, 0)] == dt.datetime(2017, 1, 1, 0, 0)
    assert dates[("February", 30, 0)] is None
    assert dates[("jAN", 1, 5)] == dt.datetime(2017, 1, 1, 5, 0)


def _clicks(spark, values):
    return spark.createDataFrame([(None, v) for v in values], "key string, value string")


def test_click_time_key_spellings_and_malformed_values(spark):
    values = [
        '{"customer_id": 7, "timestamp": "2022-01-01 10:00:00"}',
        '{"customer_id": "7", "timestamp\\n": "2022-01-01 10:00:00"}',
        '{"customer_id": "x", "OS_version": "iOS", "os_version": "Android", "timestamp": "2022-01-01T10:00:00.000Z"}',
        '{"customer_id": 7, "is_page_view": yes}',
        '', None, '[1, 2]', '{}',
    ]
    rows = C.flatten_clickstream(_clicks(spark, values)).collect()
    assert rows[0].timestamp == rows[1].timestamp == "2022-01-01 10:00:00"
    assert rows[0].customer_id == rows[1].customer_id == 7
    assert rows[2].customer_id is None and rows[2].OS_version == "iOS" and rows[2].timestamp == "2022-01-01T10:00:00"
    for r in rows[3:]:
        assert all(v is None for v in r)
    reasons = [r.reason for r in C.quarantine(
        spark.createDataFrame([("t", 0, i, dt.datetime(2022, 1, 1), None, v) for i, v in enumerate(values)],
                              "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    ).orderBy("offset").collect()]
    assert reasons == ["bad_customer_id", "not_json", "not_json", "not_json", "not_json", "bad_customer_id"]


def _bookings(spark, rows):
    full = [tuple(r.get(c) for c in BOOKING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in BOOKING_COLUMNS))


def test_booking_typing_dates_and_low_ratings(spark):
    rows = [
        dict(booking_id="BK1", customer_id="1", pickup_timestamp="2022-01-31 23:50:00",
             drop_timestamp="2022-02-01 00:20:00", rating_by_customer="1", trip_fare=" 10.50 ", cab_color="Black "),
        dict(booking_id="BK2", customer_id="x", pickup_timestamp="2022-02-30 10:00:00", rating_by_customer="2",
             cab_color="BLACK"),
        dict(booking_id="BK3", customer_id="1", pickup_timestamp="01/02/2022 10:00", rating_by_customer=None),
        dict(booking_id="BK1", customer_id="1", pickup_timestamp="2022-01-31 23:50:00",
             drop_timestamp="2022-02-01 00:20:00", rating_by_customer="1", trip_fare=" 10.50 ", cab_color="Black "),
    ]
    typed = B.typed_bookings(_bookings(spark, rows))
    by_id = {r.booking_id: r for r in typed.collect()}
    assert len(by_id) == 3 and typed.count() == 3
    assert by_id["BK1"].trip_date == dt.date(2022, 1, 31) and by_id["BK1"].trip_fare == Decimal("10.50")
    assert by_id["BK1"].cab_color == "Black "
    assert by_id["BK2"].customer_id is None and by_id["BK2"].pickup_timestamp is None
    daily = {r.trip_date: r.total_bookings for r in B.daily_bookings(typed).collect()}
    assert daily == {dt.date(2022, 1, 31): 1, None: 2}
    low = {r.month: r.low_rated_bookings for r in B.low_ratings_by_month(typed).collect()}
    assert low == {dt.date(2022, 1, 1): 1}
    colors = {r.cab_color: r.trips for r in B.trips_by_cab_color(typed).collect()}
    assert colors == {"black": 2, None: 1}


def test_presses_without_visits_have_no_ratio(spark):
    press = ('{"customer_id": 5, "button_id": "fcba68aa-1231-11eb-adc1-0242ac120002", '
             '"is_button_click": " YES ", "timestamp": "2022-01-01 10:00:00"}')
    rows = C.booking_conversion(C.flatten_clickstream(_clicks(spark, [press, press]))).collect()
    assert [(r.customer_id, r.visits, r.presses, r.conversion_ratio) for r in rows] == [(5, 0, 2, None)]


def _invoice(spark, bodies):
    return spark.createDataFrame([(b,) for b in bodies], "value string")


def test_invoice_measures_signs_and_nulls(spark):
    items = '[{"SKU": "1", "title": "A", "unit_price": 1.65, "quantity": 2}, ' \
            '{"SKU": "2", "title": "B", "unit_price": 0.50, "quantity": 1}]'
    bodies = [f'{{"invoice_no": 1, "type": "ORDER", "items": {items}}}',
              f'{{"invoice_no": "2", "type": "RETURN", "items": {items}}}',
              f'{{"invoice_no": 3, "type": "order", "items": {items}}}',
              f'{{"invoice_no": 4, "type": null, "items": {items}}}',
              '{"invoice_no": 5, "type": "ORDER", "items": []}',
              '{"invoice_no": 6, "type": "ORDER", "items": null}',
              '{"invoice_no": 7, "type": "ORDER", "items": [{"SKU": "1", "unit_price": 1.0, "quantity": null}]}',
              '{"invoice_no": 8, "type": "ORDER", "items": [{"SKU": "1"']
    rows = R.invoice_summary(R.parse_invoices(_invoice(spark, bodies))).collect()
    got = [(r.invoice_no, r.total_cost, r.total_items, r.is_order, r.is_return) for r in rows]
    assert got == [
        ("1", Decimal("3.8000"), 3, 1, 0), ("2", Decimal("-3.8000"), 3, 0, 1),
        ("3", Decimal("-3.8000"), 3, 0, 0), ("4", Decimal("-3.8000"), 3, 0, 0),
        ("5", Decimal("0.0000"), 0, 1, 0), ("6", None, None, 1, 0), ("7", None, None, 1, 0),
        (None, None, None, 0, 0),
    ]


def test_amount_formatting(spark):
    df = spark.createDataFrame([(1234.5,), (0.125,), (-0.001,), (None,)], "x double")
    assert [r.f for r in df.select(format_amount("x").alias("f")).collect()] == ["1,234.50", "0.12", "-0.00", None]


def test_sessions_split_only_after_more_than_the_gap(spark):
    base = dt.datetime(2022, 1, 1, 10, 0, 0)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=60, seconds=1),
             base + dt.timedelta(minutes=60, seconds=1)]
    values = [f'{{"customer_id": 9, "timestamp": "{t:%Y-%m-%d %H:%M:%S}"}}' for t in times]
    sessions = sorted(C.click_sessions(C.flatten_clickstream(_clicks(spark, values))).collect())
    assert [(r.session_start, r.session_end, r.events) for r in sessions] == [
        (times[0], times[1], 2), (times[2], times[2], 2)]


def test_upsert_is_idempotent_and_order_of_batches_does_not_matter(spark):
    snap = _bookings(spark, [dict(booking_id="BK1", tip_amount="0"), dict(booking_id="BK2", tip_amount="0")])
    cols = ", ".join(f"{c} string" for c in BOOKING_COLUMNS)
    changes = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 1), *[{"booking_id": "BK1", "tip_amount": "5"}.get(c) for c in BOOKING_COLUMNS]),
         (2, dt.datetime(2022, 1, 2), *[{"booking_id": "BK1", "tip_amount": "7"}.get(c) for c in BOOKING_COLUMNS]),
         (3, dt.datetime(2022, 1, 3), *[{"booking_id": "BK3", "tip_amount": "1"}.get(c) for c in BOOKING_COLUMNS])],
        f"change_seq long, updated_at timestamp, {cols}")
    once = B.apply_booking_changes(snap, changes)
    twice = B.apply_booking_changes(once, changes)
    stepwise = B.apply_booking_changes(B.apply_booking_changes(snap, changes.where("change_seq <= 1")),
                                       changes.where("change_seq > 1"))
    def view(df):
        return sorted((r.booking_id, r.tip_amount, r.last_change_seq) for r in df.collect())
    assert view(once) == [("BK1", "7", 2), ("BK2", "0", None), ("BK3", "1", 3)]
    assert view(twice) == view(once) == view(stepwise)


def test_kpis_add_up_by_country(spark):
    ts = "2022-02-06 00:00:10"
    bodies = [f'{{"invoice_no": {i}, "country": {c}, "timestamp": "{ts}", "type": "{t}", '
              f'"items": [{{"SKU": "1", "title": "A", "unit_price": 1.10, "quantity": {i}}}]}}'
              for i, c, t in [(1, '"A"', "ORDER"), (2, '"B"', "RETURN"), (3, 'null', "ORDER")]]
    summary = R.invoice_summary(R.parse_invoices(_invoice(spark, bodies)))
    report = R.country_reconciliation(summary).collect()
    assert len(report) == 1 and report[0].passed and report[0].opm_global == 3
    kpis = R.kpis_by_time(summary).collect()[0]
    assert kpis.OPM == 3 and abs(kpis.total_sale_volume - 2.2) < 1e-9 and abs(kpis.rate_of_return - 1 / 3) < 1e-12


def test_sessions_chain_across_hour_buckets(spark):
    base = dt.datetime(2022, 1, 1, 10, 50, 0)
    steps = [0, 25, 54, 84, 114, 145]
    times = [base + dt.timedelta(minutes=m) for m in steps]
    values = [f'{{"customer_id": 3, "timestamp": "{t:%Y-%m-%d %H:%M:%S}"}}' for t in times]
    sessions = sorted(C.click_sessions(C.flatten_clickstream(_clicks(spark, values))).collect())
    assert [(r.session_start, r.session_end, r.events) for r in sessions] == [
        (times[0], times[4], 5), (times[5], times[5], 1)]


def test_conversion_of_totals_and_other_pages(spark):
    visit = '{"customer_id": 1, "page_id": "p", "is_page_view": "Yes", "timestamp": "2022-01-01 10:00:00"}'
    press = '{"customer_id": 2, "button_id": "b", "is_button_click": "yes", "timestamp": "2022-01-01 10:00:00"}'
    clicks = C.flatten_clickstream(_clicks(spark, [visit, visit, press]))
    total = C.booking_conversion(clicks, by=(), page_id="p", button_id="b").collect()
    assert [(r.visits, r.presses, r.conversion_ratio) for r in total] == [(2, 1, 0.5)]
    default = C.booking_conversion(clicks).collect()
    assert sorted((r.customer_id, r.visits, r.presses) for r in default) == [(1, 0, 0), (2, 0, 0)]


def test_fact_keys_do_not_depend_on_input_partitioning(spark, data_dir):
    import os
    tx = W.load_transactions(spark, os.path.join(data_dir, "sf0.001"))
    first = sorted(W.build_star(tx).fact_atm_trans.collect())
    second = sorted(W.build_star(tx.repartition(7, "card_type")).fact_atm_trans.collect())
    assert first == second and [r.trans_id for r in first] == list(range(1, len(first) + 1))
