"""Retail invoices: nested JSON messages to per-invoice measures and one-minute KPIs.

Every transformation here works on a batch DataFrame and on a streaming one
alike; the streaming jobs in :mod:`quayside.streaming.retail` add the watermark
and sinks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.json import field, with_json_object
from quayside.functions.money import format_amount
from quayside.functions.time import parse_strict_timestamp
from quayside.operators.dedup import earliest_copy
from quayside.operators.prefix import max_of_earlier
from quayside.operators.ranking import top_n
from quayside.schemas import INVOICE_ITEM, INVOICE_TOTAL
from quayside.session import use_utc
from quayside.sources.files import write_json_lines
from quayside.sources.tables import read_table

ORDER = "ORDER"
RETURN = "RETURN"

# The message body as it is parsed: times stay text until checked against their pattern,
# quantities until known to be whole. Prices are numbers from the start: as text, a long
# one would come back rounded.
_PARSED_AS = {"unit_price": T.DecimalType(38, 10)}
ITEM_BODY = T.ArrayType(T.StructType([T.StructField(f.name, _PARSED_AS.get(f.name, T.StringType())) for f in INVOICE_ITEM.fields]))
INVOICE_BODY = T.StructType([
    T.StructField("invoice_no", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("items", ITEM_BODY),
])
INVOICE_COLUMNS = ["invoice_no", "country", "timestamp", "type", "items"]
SUMMARY_COLUMNS = ["invoice_no", "country", "timestamp", "total_cost", "total_items", "is_order", "is_return"]


def _typed_item(item: Column) -> Column:
    """An item whose fields are each null if they cannot be read; 2.0 is a whole number, 2.5 is not."""
    def typed(name: str, kind: T.DataType) -> Column:
        if isinstance(kind, T.IntegerType):
            exact = item[name].try_cast("decimal(20,4)")
            return F.when(exact == F.floor(exact), exact.try_cast(kind))
        return item[name].try_cast(kind)

    return F.struct(*[typed(f.name, f.dataType).alias(f.name) for f in INVOICE_ITEM.fields])


def parse_invoices(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decodes each message's JSON value into a typed invoice, one row per message.

    ``invoice_no`` is the text of the number (a JSON number or string), times are
    ``yyyy-MM-dd HH:mm:ss`` in UTC, unit prices are ``DECIMAL(18,4)``. A value that
    is not one well-formed JSON object gives a row of nulls; a field of the wrong type is
    null and leaves the others as they are. ``keep`` names message
    columns (partition, offset, ...) to carry along.
    """
    parsed = with_json_object(messages, "value", INVOICE_BODY, "__inv")
    return parsed.select(
        *keep,
        field("__inv", INVOICE_BODY, "invoice_no").alias("invoice_no"),
        field("__inv", INVOICE_BODY, "country").alias("country"),
        parse_strict_timestamp(field("__inv", INVOICE_BODY, "timestamp")).alias("timestamp"),
        field("__inv", INVOICE_BODY, "type").alias("type"),
        F.transform(field("__inv", INVOICE_BODY, "items"), _typed_item).alias("items"),
    )


def invoice_sign(type_col: str = "type"):
    """+1 for type exactly ``ORDER``; -1 for anything else, null included."""
    return F.when(F.col(type_col) == F.lit(ORDER), F.lit(1)).otherwise(F.lit(-1))


def total_cost(items: str = "items", type_col: str = "type"):
    """Signed sum of quantity x unit price over the items, exact in ``DECIMAL(28,4)``.

    0 for no items; null when the items or any quantity or price is null, because
    a null term makes the fold's sum null.
    """
    zero = F.lit(0).cast(INVOICE_TOTAL)
    gross = F.aggregate(F.col(items), zero,
                        lambda acc, x: (acc + x["quantity"] * x["unit_price"]).cast(INVOICE_TOTAL))
    return (gross * invoice_sign(type_col)).cast(INVOICE_TOTAL)


def total_items(items: str = "items"):
    """Sum of quantities, positive for returns too; 0 for no items; null if any quantity is,
    or if the sum exceeds the integer range."""
    return F.aggregate(F.col(items), F.lit(0), lambda acc, x: F.try_add(acc, x["quantity"]))


def flag(type_col: str, value: str):
    """1 if the type is exactly ``value`` (case-sensitive), else 0, also for null."""
    return F.when(F.col(type_col) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def invoice_summary(invoices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-invoice measures in one projection: signed cost, items and type flags."""
    return invoices.select(
        *keep, "invoice_no", "country", "timestamp",
        total_cost().alias("total_cost"), total_items().alias("total_items"),
        flag("type", ORDER).alias("is_order"), flag("type", RETURN).alias("is_return"),
    )


def first_copy_per_invoice(summary_with_arrival: DataFrame) -> DataFrame:
    """One row per non-null invoice number: the copy with the earliest broker time,
    then lowest partition and offset. Needs the message columns ``arrival``,
    ``partition`` and ``offset`` next to the summary columns."""
    rows = summary_with_arrival.where(F.col("invoice_no").isNotNull())
    return earliest_copy(rows, ["invoice_no"], ["arrival", "partition", "offset"])


def _with_arrival(messages: DataFrame) -> DataFrame:
    return messages.withColumnRenamed("timestamp", "arrival")


def deduplicated_summary(messages: DataFrame) -> DataFrame:
    """Invoice summaries with redelivered copies removed (one row per invoice number)."""
    summary = invoice_summary(parse_invoices(_with_arrival(messages), keep=("arrival", "partition", "offset")),
                              keep=("arrival", "partition", "offset"))
    return first_copy_per_invoice(summary).select(*SUMMARY_COLUMNS)


def _kpi_aggregates(summary: DataFrame, keys: list, size: str) -> DataFrame:
    rows = summary.where(F.col("timestamp").isNotNull())
    return rows.groupBy(F.window("timestamp", size).alias("window"), *keys).agg(
        F.count("invoice_no").alias("OPM"),
        F.sum("total_cost").alias("__sales"),
        F.count("total_cost").alias("__costs"),
        F.sum("is_return").alias("__returns"),
        F.count(F.lit(1)).alias("__rows"),
    )


def kpis_by_time(summary: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per tumbling window: invoices (returns included), net sales, average signed
    transaction size and the share of invoices that are returns.

    Sales are summed exactly as decimals and turned into doubles last.
    """
    agg = _kpi_aggregates(summary, [], size)
    sales = F.col("__sales").cast("double")
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "OPM",
        sales.alias("total_sale_volume"),
        F.try_divide(sales, F.col("__costs")).alias("average_transaction_size"),
        F.try_divide(F.col("__returns").cast("double"), F.col("__rows")).alias("rate_of_return"),
    )


def kpis_by_time_country(summary: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per tumbling window and country: invoices, net sales and rate of return."""
    agg = _kpi_aggregates(summary, ["country"], size)
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "country", "OPM",
        F.col("__sales").cast("double").alias("total_sale_volume"),
        F.try_divide(F.col("__returns").cast("double"), F.col("__rows")).alias("rate_of_return"),
    )


def interval_filter(df: DataFrame, start: dt.datetime, minutes: int = 10, column: str = "window_start") -> DataFrame:
    """Rows whose ``column`` lies in ``[start, start + minutes)``."""
    end = start + dt.timedelta(minutes=minutes)
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """The KPIs as display text: two decimals with thousands separators; OPM stays a number."""
    return kpis.select(
        "window_start", "window_end", "OPM",
        format_amount("total_sale_volume").alias("total_sale_volume"),
        format_amount("average_transaction_size").alias("average_transaction_size"),
        format_amount("rate_of_return").alias("rate_of_return"),
    )


def country_reconciliation(summary: DataFrame, size: str = "1 minute") -> DataFrame:
    """Checks, per window, that the per-country KPIs add up to the global KPIs.

    Both sides are the aggregates that :func:`kpis_by_time` and :func:`kpis_by_time_country`
    publish, computed apart, so an error in either shows. Counts are compared as integers
    and sales as exact decimal sums, so rounding can neither hide nor fake a difference. A
    window that only one side has does not pass.
    """
    start = F.col("window.start").alias("window_start")
    whole = _kpi_aggregates(summary, [], size).select(
        start, F.col("OPM").alias("opm_global"), F.col("__sales").alias("__sg"), F.col("__returns").alias("returns_global"))
    countries = _kpi_aggregates(summary, ["country"], size).groupBy(start).agg(
        F.sum("OPM").alias("opm_countries"), F.sum("__sales").alias("__sc"), F.sum("__returns").alias("returns_countries"))
    return whole.join(countries, "window_start", "full").select(
        "window_start", "opm_global", "opm_countries",
        F.col("__sg").cast("double").alias("sales_global"), F.col("__sc").cast("double").alias("sales_countries"),
        "returns_global", "returns_countries",
        (F.coalesce(F.col("opm_global") == F.col("opm_countries"), F.lit(False))
         & F.coalesce(F.col("returns_global") == F.col("returns_countries"), F.lit(False))
         & F.col("__sg").eqNullSafe(F.col("__sc"))).alias("passed"),
    )


def country_daily_sales(summary: DataFrame) -> DataFrame:
    """Net sales, orders and returns per UTC day and country (null country a group)."""
    rows = summary.where(F.col("timestamp").isNotNull())
    agg = rows.groupBy(F.to_date("timestamp").alias("sale_date"), "country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("is_order").cast("bigint").alias("orders"),
        F.sum("is_return").cast("bigint").alias("returns"),
        F.sum("total_items").cast("bigint").alias("items"),
        F.sum("total_cost").cast(T.DecimalType(38, 4)).alias("net_sales"),
    )
    return agg.withColumn("return_rate", F.try_divide(F.col("returns").cast("double"), F.col("invoices")))


def sales_projection(summary: DataFrame, day: dt.date) -> DataFrame:
    """Per country and hour of ``day``: the sales projected from the days before, and those made.

    A country's average sales an hour are spread over the day as invoices of all countries
    were: a small country has too few of its own to tell its hours apart. Only invoices
    before ``day`` shape the projection, and only countries that had some are returned.
    Returns count as negative sales; invoices without time, country or cost are left out.
    """
    earlier = F.col("timestamp") < F.lit(day)
    rows = summary.where(F.col("timestamp").isNotNull() & F.col("country").isNotNull() & F.col("total_cost").isNotNull()
                         & (F.to_date("timestamp") <= F.lit(day)))
    hourly = rows.groupBy("country", F.hour("timestamp").alias("hour")).agg(
        F.count_if(earlier).alias("invoices"), F.sum(F.when(earlier, F.col("total_cost"))).alias("before"),
        F.sum(F.when(~earlier, F.col("total_cost"))).alias("actual"), F.min(F.to_date("timestamp")).alias("first_day"))
    countries = hourly.groupBy("country").agg(
        F.sum("before").cast("double").alias("sales"), F.min("first_day").alias("first_day"), F.sum("invoices").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("invoices", "actual")))).alias("hours")).where("total > 0")
    cells = countries.select("country", "sales", "first_day", "total", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "hours").withColumn(
        "cell", F.try_element_at("hours", F.col("hour")))
    # Every country has one row in each hour, so an hour's rows also hold the totals of the whole day.
    same_hour = Window.partitionBy("hour")
    share = F.coalesce(F.sum("cell.invoices").over(same_hour), F.lit(0)) / F.sum("total").over(same_hour)
    days = F.date_diff(F.lit(day), F.min("first_day").over(same_hour))
    return cells.select("country", "hour", F.coalesce("cell.actual", F.lit(0)).cast(T.DecimalType(38, 4)).alias("actual_sales"),
                        (F.col("sales") / days * share).alias("projected_sales"))


def sku_sales(invoices: DataFrame) -> DataFrame:
    """Units ordered and returned, net revenue and invoice count per SKU.

    The items are exploded and aggregated per SKU; every task pre-aggregates its
    items before the shuffle, so a best-selling SKU is no hot spot. Sums over no
    qualifying items are null.
    """
    items = invoices.select("invoice_no", "type", F.explode("items").alias("item")).select(
        "invoice_no", "type", F.col("item.SKU").alias("SKU"),
        F.col("item.quantity").alias("quantity"), F.col("item.unit_price").alias("unit_price"))
    signed = (invoice_sign("type") * F.col("quantity") * F.col("unit_price"))
    return items.groupBy("SKU").agg(
        F.sum(F.when(F.col("type") == F.lit(ORDER), F.col("quantity"))).cast("bigint").alias("units_ordered"),
        F.sum(F.when(F.col("type") == F.lit(RETURN), F.col("quantity"))).cast("bigint").alias("units_returned"),
        F.sum(signed).cast(T.DecimalType(38, 4)).alias("net_revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def products_bought_together(invoices: DataFrame) -> DataFrame:
    """Per pair of SKUs that were ordered on one invoice: the invoices with both and with
    each, and the lift, which is how many times more often they meet than by chance.

    Only invoices of type exactly ``ORDER`` count. A SKU counts once per invoice, null
    SKUs not at all. The pairs of a basket are written one SKU at a time, so a very large
    basket never stands in memory as pairs, and they are summed up before the shuffle.
    """
    baskets = invoices.where(F.col("type") == F.lit(ORDER)).select(F.array_sort(F.array_distinct(
        F.filter(F.transform("items", lambda item: item["SKU"]), lambda sku: sku.isNotNull()))).alias("skus")).where(F.size("skus") > 0)
    placed = baskets.select("skus", F.posexplode("skus").alias("place", "sku_a"))
    pairs = placed.select("sku_a", F.explode(F.slice("skus", F.col("place") + 2, F.size("skus"))).alias("sku_b")).groupBy(
        "sku_a", "sku_b").agg(F.count(F.lit(1)).alias("invoices"))
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("sold"))
    whole = baskets.agg(F.count(F.lit(1)).cast("double").alias("baskets"))  # one row
    counted = pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("sold").alias("invoices_a")), "sku_a").join(
        sold.select(F.col("sku").alias("sku_b"), F.col("sold").alias("invoices_b")), "sku_b").join(F.broadcast(whole))
    lift = F.col("invoices") * F.col("baskets") / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return counted.select("sku_a", "sku_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))


def top_skus_by_revenue(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the highest net revenue, ties broken by SKU."""
    rows = sales.where(F.col("SKU").isNotNull() & F.col("net_revenue").isNotNull()).select(
        "SKU", "net_revenue", "units_ordered", "units_returned")
    return top_n(rows, n, [F.col("net_revenue").desc(), F.col("SKU").asc()])


def basket_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: invoices, and approximate median and 95th percentile of items per invoice.

    ``percentile_approx`` keeps a fixed-size sketch per day that merges across
    tasks; its rank error is at most ``n / accuracy``.
    """
    rows = summary.where(F.col("timestamp").isNotNull() & F.col("total_items").isNotNull())
    agg = rows.groupBy(F.to_date("timestamp").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("total_items", [0.5, 0.95], accuracy).alias("__q"))
    return agg.select("sale_date", "invoices", F.col("__q")[0].cast("int").alias("p50"),
                      F.col("__q")[1].cast("int").alias("p95"))


def late_invoices(messages: DataFrame, allowance_seconds: int = 60) -> DataFrame:
    """Messages whose event time is more than the allowance before the latest event
    time seen among all messages that arrived earlier (broker time, partition, offset).

    This is the side output of the watermark: the rows a one-minute watermark
    would judge late if every message were its own trigger.
    """
    summary = invoice_summary(
        parse_invoices(_with_arrival(messages), keep=("arrival", "partition", "offset")),
        keep=("arrival", "partition", "offset"))
    rows = summary.where(F.col("timestamp").isNotNull()).select(
        "arrival", "partition", "offset", "invoice_no", F.col("timestamp").alias("event_time"),
        F.unix_micros("timestamp").alias("__event_us"))
    ranked = max_of_earlier(rows, ["arrival", "partition", "offset"], "__event_us", "__seen_us")
    lateness_us = F.col("__seen_us") - F.col("__event_us")
    late = ranked.where(lateness_us > F.lit(allowance_seconds * 1_000_000))
    return late.select("partition", "offset", "invoice_no", "event_time",
                       (lateness_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


# Entry points over a folder of input tables -----------------------------------------------


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "invoice_messages")


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return invoice_summary(parse_invoices(_messages(spark, root)))


def run_parse_invoices(spark: SparkSession, root: str) -> DataFrame:
    return parse_invoices(_messages(spark, root))


def run_invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def run_invoice_dedup(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated_summary(_messages(spark, root))


def run_kpis_by_time_batch(spark: SparkSession, root: str) -> DataFrame:
    return kpis_by_time(_summary(spark, root))


def run_kpis_by_time_country_batch(spark: SparkSession, root: str) -> DataFrame:
    return kpis_by_time_country(_summary(spark, root))


def run_kpi_report_formatted(spark: SparkSession, root: str) -> DataFrame:
    return formatted_kpis(kpis_by_time(_summary(spark, root)))


def run_kpi_country_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return country_reconciliation(_summary(spark, root))


def run_country_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return country_daily_sales(deduplicated_summary(_messages(spark, root)))


def deduplicated_invoices(messages: DataFrame) -> DataFrame:
    """Typed invoices, one message per invoice number, chosen as in :func:`deduplicated_summary`."""
    invoices = parse_invoices(_with_arrival(messages), keep=("arrival", "partition", "offset"))
    rows = invoices.where(F.col("invoice_no").isNotNull())
    return earliest_copy(rows, ["invoice_no"], ["arrival", "partition", "offset"]).select(*INVOICE_COLUMNS)


def _deduplicated_invoices(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated_invoices(_messages(spark, root))


def run_sku_sales(spark: SparkSession, root: str) -> DataFrame:
    return sku_sales(_deduplicated_invoices(spark, root))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(_deduplicated_invoices(spark, root))


def run_sales_projection(spark: SparkSession, root: str, day: dt.date = dt.date(2022, 2, 12)) -> DataFrame:
    """The projection of ``day`` from the invoices under ``root``, each counted once."""
    return sales_projection(deduplicated_summary(_messages(spark, root)), day)


def run_top_skus_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_skus_by_revenue(sku_sales(_deduplicated_invoices(spark, root)))


def run_basket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return basket_quantiles(deduplicated_summary(_messages(spark, root)))


def run_late_invoices(spark: SparkSession, root: str) -> DataFrame:
    return late_invoices(_messages(spark, root))


EVALUATION_START = dt.datetime(2022, 2, 6, 0, 0, 0, tzinfo=dt.timezone.utc)


def extract_interval(summary: DataFrame, out_root: str | None, start: dt.datetime = EVALUATION_START,
                     minutes: int = 10) -> DataFrame:
    """The time KPIs of ``minutes`` consecutive one-minute windows from ``start`` (UTC),
    not one window of ``minutes``; minutes without invoices give no row.

    Rows outside the interval are dropped before aggregating, since a window's start
    lies in the interval exactly when its rows' event times do. With ``out_root`` the
    time KPIs and the time-and-country KPIs of the interval are written as JSON-lines
    folders ``kpis_by_time`` and ``kpis_by_time_country`` under it (replaced).
    """
    rows = interval_filter(summary, start, minutes, column="timestamp")
    by_time = kpis_by_time(rows)
    if out_root:
        write_json_lines(by_time, f"{out_root.rstrip('/')}/kpis_by_time")
        write_json_lines(kpis_by_time_country(rows), f"{out_root.rstrip('/')}/kpis_by_time_country")
    return by_time


def run_kpi_interval_extract(spark: SparkSession, root: str, out_root: str | None = None,
                             start: dt.datetime = EVALUATION_START, minutes: int = 10) -> DataFrame:
    """The evaluation extract of the invoices under ``root``, written under ``out_root``
    (a new folder in the checkpoint area when not given)."""
    from quayside.session import work_dir
    return extract_interval(_summary(spark, root), out_root or work_dir(spark, "kpi-extract"), start, minutes)


def store_late_invoices(messages: DataFrame, table: str, allowance_seconds: int = 60) -> DataFrame:
    """Writes the late invoices to the catalog table ``table`` (replaced) and returns them."""
    from quayside.sources.catalog import publish_table

    publish_table(late_invoices(messages, allowance_seconds), table)
    return messages.sparkSession.table(table)


def run_store_late_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The late invoices under ``root``, kept in the table ``late_invoices``."""
    return store_late_invoices(_messages(spark, root), "late_invoices")
