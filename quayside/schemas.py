"""Declared schemas of the inputs and outputs. Column order is part of the contract
for headerless CSV, so every list here is in file order."""

from __future__ import annotations

from pyspark.sql import types as T

# The ATM withdrawal extract, 34 columns in the extract's fixed order.
ATM_TRANSACTION_FIELDS = [
    ("year", T.IntegerType()), ("month", T.StringType()), ("day", T.IntegerType()),
    ("weekday", T.StringType()), ("hour", T.IntegerType()), ("atm_status", T.StringType()),
    ("atm_id", T.StringType()), ("atm_manufacturer", T.StringType()), ("atm_location", T.StringType()),
    ("atm_streetname", T.StringType()), ("atm_street_number", T.IntegerType()),
    ("atm_zipcode", T.IntegerType()), ("atm_lat", T.DoubleType()), ("atm_lon", T.DoubleType()),
    ("currency", T.StringType()), ("card_type", T.StringType()), ("transaction_amount", T.IntegerType()),
    ("service", T.StringType()), ("message_code", T.StringType()), ("message_text", T.StringType()),
    ("weather_lat", T.DoubleType()), ("weather_lon", T.DoubleType()), ("weather_city_id", T.IntegerType()),
    ("weather_city_name", T.StringType()), ("temp", T.DoubleType()), ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()), ("wind_speed", T.IntegerType()), ("wind_deg", T.IntegerType()),
    ("rain_3h", T.DoubleType()), ("clouds_all", T.IntegerType()), ("weather_id", T.IntegerType()),
    ("weather_main", T.StringType()), ("weather_description", T.StringType()),
]
ATM_TRANSACTIONS = T.StructType([T.StructField(n, t, True) for n, t in ATM_TRANSACTION_FIELDS])

# The address of an ATM as it appears in the extract.
ATM_ADDRESS = ["atm_location", "atm_streetname", "atm_street_number", "atm_zipcode", "atm_lat", "atm_lon"]

# Star schema tables, in export column order.
DIM_LOCATION = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("location", T.StringType()),
    T.StructField("streetname", T.StringType()), T.StructField("street_number", T.IntegerType()),
    T.StructField("zipcode", T.IntegerType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
DIM_CARD_TYPE = T.StructType([T.StructField("card_type_id", T.LongType()), T.StructField("card_type", T.StringType())])
DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()), T.StructField("full_date_time", T.TimestampType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.StringType()),
    T.StructField("day", T.IntegerType()), T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
])
DIM_ATM = T.StructType([
    T.StructField("atm_id", T.LongType()), T.StructField("atm_number", T.StringType()),
    T.StructField("atm_manufacturer", T.StringType()), T.StructField("atm_location_id", T.LongType()),
])
FACT_ATTRIBUTES = ["atm_status", "currency", "service", "transaction_amount", "message_code", "message_text",
                   "rain_3h", "clouds_all", "weather_id", "weather_main", "weather_description"]
FACT_ATM_TRANS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ["trans_id", "atm_id", "weather_loc_id", "date_id", "card_type_id"]]
    + [f for f in ATM_TRANSACTIONS.fields if f.name in FACT_ATTRIBUTES]
)
STAR_SCHEMAS = {
    "dim_location": DIM_LOCATION,
    "dim_card_type": DIM_CARD_TYPE,
    "dim_date": DIM_DATE,
    "dim_atm": DIM_ATM,
    "fact_atm_trans": FACT_ATM_TRANS,
}

# The bookings extract: 19 text columns in the operational table's order.
BOOKING_COLUMNS = [
    "booking_id", "customer_id", "driver_id", "customer_app_version", "customer_phone_os_version",
    "pickup_lat", "pickup_lon", "drop_lat", "drop_lon", "pickup_timestamp", "drop_timestamp",
    "trip_fare", "tip_amount", "currency_code", "cab_color", "cab_registration_no",
    "customer_rating_by_driver", "rating_by_customer", "passenger_count",
]
BOOKINGS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in BOOKING_COLUMNS])

# Messages of a topic, as a broker hands them out.
TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
])

# A message as landed unparsed: key and value text only.
LANDED_MESSAGE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

# The 12 clickstream columns produced by flattening a click message.
CLICKSTREAM = T.StructType([
    T.StructField("customer_id", T.IntegerType()), T.StructField("app_version", T.StringType()),
    T.StructField("OS_version", T.StringType()), T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()), T.StructField("page_id", T.StringType()),
    T.StructField("button_id", T.StringType()), T.StructField("is_button_click", T.StringType()),
    T.StructField("is_page_view", T.StringType()), T.StructField("is_scroll_up", T.StringType()),
    T.StructField("is_scroll_down", T.StringType()), T.StructField("timestamp", T.StringType()),
])

# Money: unit prices as read, and per-invoice totals.
PRICE = T.DecimalType(18, 4)
INVOICE_TOTAL = T.DecimalType(28, 4)

INVOICE_ITEM = T.StructType([
    T.StructField("SKU", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("unit_price", PRICE), T.StructField("quantity", T.IntegerType()),
])
INVOICE = T.StructType([
    T.StructField("invoice_no", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("type", T.StringType()),
    T.StructField("items", T.ArrayType(INVOICE_ITEM)),
])
INVOICE_SUMMARY = T.StructType([
    T.StructField("invoice_no", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("total_cost", INVOICE_TOTAL),
    T.StructField("total_items", T.IntegerType()), T.StructField("is_order", T.IntegerType()),
    T.StructField("is_return", T.IntegerType()),
])
KPIS_BY_TIME = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("OPM", T.LongType()), T.StructField("total_sale_volume", T.DoubleType()),
    T.StructField("average_transaction_size", T.DoubleType()), T.StructField("rate_of_return", T.DoubleType()),
])
KPIS_BY_TIME_COUNTRY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("country", T.StringType()), T.StructField("OPM", T.LongType()),
    T.StructField("total_sale_volume", T.DoubleType()), T.StructField("rate_of_return", T.DoubleType()),
])
