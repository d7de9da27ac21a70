"""A field that cannot be read is null and leaves the rest of its message alone."""

from decimal import Decimal

import pytest

from quayside.plans import clickstream, retail

# Message bodies made up for the test.
INVOICE = '{"invoice_no": 7, "country": "Malta", "timestamp": "2022-02-07 10:00:00", "type": "ORDER", "items": %s}'
ITEM = '{"SKU": "a", "title": "A", "unit_price": %s, "quantity": %s}'


def _invoice(spark, items):
    messages = spark.createDataFrame([(INVOICE % items,)], "value string")
    return retail.invoice_summary(retail.parse_invoices(messages)).first()


@pytest.mark.parametrize("quantity, items", [('"2"', 2), ("2.0", 2), ("2.5", None), ("3000000000", None), ('"x"', None), ("[1]", None)])
def test_a_mistyped_quantity_keeps_the_invoice(spark, quantity, items):
    row = _invoice(spark, "[" + ITEM % ("1.5", quantity) + "]")
    assert (row.invoice_no, row.country, row.total_items) == ("7", "Malta", items)
    assert row.timestamp is not None


def test_a_long_price_stays_exact(spark):
    row = _invoice(spark, "[" + ITEM % ("12345678901234.5678", "1") + "]")
    assert row.total_cost == Decimal("12345678901234.5678")


@pytest.mark.parametrize("price, cost", [('"3.25"', Decimal("6.5")), ('"x"', None), ("[1]", None), ("1e30", None)])
def test_a_mistyped_price_keeps_the_invoice(spark, price, cost):
    row = _invoice(spark, "[" + ITEM % (price, "2") + "]")
    assert (row.invoice_no, row.total_items, row.total_cost) == ("7", 2, cost)


def test_items_that_are_no_list_keep_the_invoice(spark):
    assert _invoice(spark, '"none"').invoice_no == "7"


def test_quantities_beyond_the_integer_range_do_not_fail(spark):
    row = _invoice(spark, "[" + ", ".join([ITEM % ("1", "2000000000")] * 2) + "]")
    assert row.total_items is None and row.total_cost == 4_000_000_000


@pytest.mark.parametrize("value", ["{'page_id': 'p'}", '{"page_id": NaN}', '{"page_id": "p"} more', '{"page_id": "p"}{"page_id": "q"}',
                                   '{"page_id": "p"},{"page_id": "q"}', '["p"]', '"p"', "5", "", '{"page_id": "p"'])
def test_other_text_is_no_json_object(spark, value):
    row = clickstream.flatten_clickstream(spark.createDataFrame([(value,)], "value string"), with_validity=True).first()
    assert row.page_id is None and not row.is_json_object


def test_coordinates_are_decimal_numbers(spark):
    row = clickstream.flatten_clickstream(spark.createDataFrame([('{"lat": "12d", "lon": -1.5}',)], "value string")).first()
    assert (row.lat, row.lon) == (None, -1.5)
