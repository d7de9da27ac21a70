"""Clickstream: landed app messages to the 12 clickstream columns and the
questions asked of them (conversion, active users, sessions, arrival lag).

Each message's JSON is parsed once with a declared schema of text fields, rather
than once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.json import field, with_json_object
from quayside.functions.text import decimal_text, is_yes, normalised
from quayside.functions.time import parse_event_time
from quayside.operators.asof import with_last_event
from quayside.operators.dedup import earliest_copy
from quayside.session import use_utc
from quayside.sources.tables import read_table

# The booking page and its Book Now button.
BOOKING_PAGE = "e7bc5fb2-1231-11eb-adc1-0242ac120002"
BOOK_NOW_BUTTON = "fcba68aa-1231-11eb-adc1-0242ac120002"

CLICK_COLUMNS = ["customer_id", "app_version", "OS_version", "lat", "lon", "page_id", "button_id",
                 "is_button_click", "is_page_view", "is_scroll_up", "is_scroll_down", "timestamp"]

# Every field is read as text; JSON strings come unquoted, numbers as written.
# Two spellings exist for the OS key and for the time key (one with a trailing newline).
CLICK_BODY = T.StructType([T.StructField(n, T.StringType()) for n in [
    "customer_id", "app_version", "OS_version", "os_version", "lat", "lon", "page_id", "button_id",
    "is_button_click", "is_page_view", "is_scroll_up", "is_scroll_down", "timestamp", "timestamp\n",
]])


def flatten_clickstream(messages: DataFrame, keep: tuple[str, ...] = (), with_validity: bool = False) -> DataFrame:
    """One row of the 12 clickstream columns per message; no message is dropped.

    ``customer_id`` is an integer within INT range (number or text), ``lat`` and
    ``lon`` floats, ``timestamp`` the first 19 characters of the time text. A value
    that is not one well-formed JSON object gives a row of nulls. ``keep`` names
    message columns to carry along (topic, partition, offset, broker time);
    ``with_validity`` adds ``is_json_object``.
    """
    parsed = with_json_object(messages, "value", CLICK_BODY, "__click")

    def text(name: str) -> Column:
        return field("__click", CLICK_BODY, name)

    return parsed.select(
        *keep,
        text("customer_id").try_cast("int").alias("customer_id"),
        text("app_version").alias("app_version"),
        F.coalesce(text("OS_version"), text("os_version")).alias("OS_version"),
        decimal_text(text("lat")).try_cast("float").alias("lat"),
        decimal_text(text("lon")).try_cast("float").alias("lon"),
        text("page_id").alias("page_id"),
        text("button_id").alias("button_id"),
        text("is_button_click").alias("is_button_click"),
        text("is_page_view").alias("is_page_view"),
        text("is_scroll_up").alias("is_scroll_up"),
        text("is_scroll_down").alias("is_scroll_down"),
        F.substring(F.coalesce(text("timestamp"), text("timestamp\n")), 1, 19).alias("timestamp"),
        *([F.col("__click_ok").alias("is_json_object")] if with_validity else []),
    )


def with_actions(clicks: DataFrame, page_id: str = BOOKING_PAGE, button_id: str = BOOK_NOW_BUTTON) -> DataFrame:
    """Adds ``is_visit`` (the page viewed), ``is_press`` (the button pressed) and
    ``event_time`` (the time text parsed as UTC, with a space or T, else null).
    The page and button default to the booking page and its Book Now button."""
    return clicks.withColumns({
        "is_visit": (F.col("page_id") == F.lit(page_id)) & is_yes("is_page_view"),
        "is_press": (F.col("button_id") == F.lit(button_id)) & is_yes("is_button_click"),
        "event_time": parse_event_time("timestamp"),
    }).withColumns({
        "is_visit": F.coalesce("is_visit", F.lit(False)),
        "is_press": F.coalesce("is_press", F.lit(False)),
    })


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den)


def booking_conversion(clicks: DataFrame, by: tuple[str, ...] = ("customer_id",), page_id: str = BOOKING_PAGE,
                       button_id: str = BOOK_NOW_BUTTON) -> DataFrame:
    """Visits of a page, presses of a button and presses per visit, per group.

    By default per customer (rows without a customer id left out), for the booking
    page and its Book Now button. ``by=()`` gives one row: the ratio of the totals.
    The ratio is null without visits and may exceed 1.
    """
    rows = with_actions(clicks, page_id, button_id)
    for key in by:
        rows = rows.where(F.col(key).isNotNull())
    agg = rows.groupBy(*by).agg(F.count_if("is_visit").alias("visits"), F.count_if("is_press").alias("presses"))
    return agg.withColumn("conversion_ratio", _ratio(F.col("presses"), F.col("visits")))


def users_by_os(clicks: DataFrame) -> DataFrame:
    """Distinct customers per operating system (trimmed, lower-cased; null a group)."""
    rows = clicks.where(F.col("customer_id").isNotNull())
    return rows.groupBy(normalised("OS_version").alias("os")).agg(F.count_distinct("customer_id").alias("users"))


def conversion_by_os(clicks: DataFrame) -> DataFrame:
    """Visits, presses, users and the ratio of total presses to total visits, per OS."""
    rows = with_actions(clicks)
    agg = rows.groupBy(normalised("OS_version").alias("os")).agg(
        F.count_if("is_visit").alias("visits"), F.count_if("is_press").alias("presses"),
        F.count_distinct("customer_id").alias("users"))
    return agg.withColumn("conversion_ratio", _ratio(F.col("presses"), F.col("visits")))


def _timed(clicks: DataFrame) -> DataFrame:
    return with_actions(clicks).where(F.col("event_time").isNotNull())


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Per UTC event date: events (copies included) and distinct customers."""
    return _timed(clicks).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("users"))


def approx_daily_active_users(clicks: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Like :func:`daily_active_users` with a HyperLogLog++ estimate of the users.

    The sketch has a fixed size per day and merges across tasks in any order, so
    the estimate does not depend on partitioning; ``rsd`` is its relative
    standard error, 0.5% by default so that a 3% error is a six-sigma event.
    """
    agg = _timed(clicks).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("customer_id", rsd).alias("__est"))
    return agg.select("event_date", "events", F.col("__est").cast("double").alias("estimated_users"))


def click_funnel_daily(clicks: DataFrame) -> DataFrame:
    """Per UTC event date: page views, booking-page visits, presses, pressing customers, ratio."""
    agg = _timed(clicks).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_if(is_yes("is_page_view")).alias("page_views"),
        F.count_if("is_visit").alias("visits"),
        F.count_if("is_press").alias("presses"),
        F.count_distinct(F.when(F.col("is_press"), F.col("customer_id"))).alias("pressing_customers"))
    return agg.withColumn("conversion_ratio", _ratio(F.col("presses"), F.col("visits")))


def click_sessions(clicks: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Each customer's events split into sessions at gaps of more than ``gap_minutes``.

    Spark's session windows close when the next event is at or past the last
    event plus the gap; widening the gap by one microsecond keeps an event exactly
    ``gap_minutes`` later in the same session, as the rule requires.

    Sessions are built in two aggregations so that a very active customer is not
    one task's work. First per customer and time ``bucket`` (an hour by default):
    a customer's events spread over as many tasks as they have active hours, and
    each (customer, hour) yields its partial sessions. Then the partial sessions of
    a customer are merged: a partial session from ``start`` to ``end`` is a session
    window of length ``end - start`` plus the gap, so neighbours at most the gap
    apart overlap and merge. That second step sees at most one partial session per
    active hour and session of a customer, a number bounded by the time span
    rather than by the customer's event count.
    """
    rows = _timed(clicks).where(F.col("customer_id").isNotNull())
    gap_us = gap_minutes * 60 * 1_000_000 + 1
    partial = rows.groupBy(
        "customer_id", F.date_trunc(bucket, "event_time").alias("__bucket"),
        F.session_window("event_time", f"{gap_us} microseconds").alias("__s"),
    ).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_if("is_visit").alias("visits"),
        F.count_if("is_press").alias("presses"),
    )
    span_us = F.unix_micros("session_end") - F.unix_micros("session_start") + F.lit(gap_us)
    reach = F.make_interval(secs=(span_us.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
    merged = partial.groupBy("customer_id", F.session_window("session_start", reach).alias("__s")).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("visits").alias("visits"), F.sum("presses").alias("presses"),
    )
    return merged.select("customer_id", "session_start", "session_end", "events", "visits", "presses")


def press_to_pickup(typed_bookings: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each ride with its customer's last Book Now press before pickup, and the seconds between.

    Both are null without an earlier press, a customer or a pickup time. Rides may share a press.
    """
    presses = _timed(clicks).where("is_press").select(F.col("customer_id").cast("bigint").alias("customer_id"), "event_time")
    linked = with_last_event(typed_bookings.select("booking_id", "customer_id", "pickup_timestamp"), presses, "customer_id",
                             "pickup_timestamp", "event_time", "last_press")
    waited = F.unix_seconds("pickup_timestamp") - F.unix_seconds("last_press")
    return linked.withColumn("wait_seconds", waited)


def click_page_flow(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per session with a Book Now press: when it was first pressed, and the pages viewed before, in order.

    Events of equal time are taken in the order of arrival. Sessions are those of
    :func:`click_sessions`; their presses and page views find them through the hours that a
    session touches, so a busy customer's events spread over tasks. Only the views of one
    session come together in one row.
    """
    arrived = deduplicate_messages(messages).withColumnRenamed("timestamp", "arrival")
    clicks = flatten_clickstream(arrived, keep=("arrival", "partition", "offset"))
    sessions = click_sessions(clicks, gap_minutes).where("presses > 0").select(
        "customer_id", "session_start", "session_end",
        F.explode(F.sequence(F.date_trunc("hour", "session_start"), F.date_trunc("hour", "session_end"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    place = F.struct("event_time", "arrival", "partition", "offset").alias("place")
    events = _timed(clicks).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.date_trunc("hour", "event_time").alias("hour"), "event_time", place, "is_press",
        F.when(is_yes("is_page_view"), F.col("page_id")).alias("page")).where(F.col("is_press") | F.col("page").isNotNull())
    inside = (F.col("event_time") >= F.col("session_start")) & (F.col("event_time") <= F.col("session_end"))
    flows = events.join(sessions, ["customer_id", "hour"]).where(inside).groupBy("customer_id", "session_start").agg(
        F.min(F.when(F.col("is_press"), F.col("place"))).alias("press"),
        F.sort_array(F.collect_list(F.when(F.col("page").isNotNull(), F.struct("place", "page")))).alias("views"))
    before = F.filter("views", lambda view: view["place"] < F.col("press"))
    return flows.select("customer_id", "session_start", F.col("press.event_time").alias("press_time"),
                        F.transform(before, lambda view: view["page"]).alias("pages"))


def click_arrival_lag(messages: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per UTC broker date: messages with a parseable event time, how many arrived more
    than ``late_after_seconds`` after their event time, and the worst delay."""
    clicks = flatten_clickstream(messages.withColumnRenamed("timestamp", "arrival"), keep=("arrival",))
    rows = _timed(clicks)
    delay = ((F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("bigint")
    with_delay = rows.select(F.to_date("arrival").alias("arrival_date"), delay.alias("delay"))
    return with_delay.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > F.lit(late_after_seconds)).alias("late_messages"),
        F.max("delay").alias("max_delay_seconds"))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One message per group of copies (equal key and value, nulls equal): the copy
    with the earliest broker time, then lowest partition, then lowest offset."""
    return earliest_copy(messages, ["key", "value"], ["timestamp", "partition", "offset", "topic"])


def unusable_reason() -> Column:
    """Why a flattened message cannot be used (``not_json``, ``bad_customer_id`` or
    ``bad_timestamp``, the first that applies), or null. Needs ``is_json_object``."""
    return (F.when(~F.col("is_json_object"), F.lit("not_json"))
            .when(F.col("customer_id").isNull(), F.lit("bad_customer_id"))
            .when(parse_event_time("timestamp").isNull(), F.lit("bad_timestamp")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, each with the reason of :func:`unusable_reason`."""
    flat = flatten_clickstream(messages.withColumnRenamed("timestamp", "arrival"),
                               keep=("topic", "partition", "offset", "value"), with_validity=True)
    tagged = flat.withColumn("reason", unusable_reason())
    return tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")


def split_valid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid clickstream rows, quarantined messages)`` from one set of messages."""
    flat = flatten_clickstream(messages, with_validity=True)
    valid = flat.where(F.col("is_json_object") & F.col("customer_id").isNotNull()
                       & parse_event_time("timestamp").isNotNull()).select(*CLICK_COLUMNS)
    return valid, quarantine(messages)


def store_validated(messages: DataFrame, valid_path: str, quarantine_table: str) -> DataFrame:
    """Writes the usable clickstream rows to ``valid_path`` (Parquet, replaced) and the
    quarantined messages to the catalog table ``quarantine_table`` (replaced); returns
    the quarantine rows as stored."""
    from quayside.sources.catalog import publish_table

    valid, rejected = split_valid(messages)
    valid.write.mode("overwrite").parquet(valid_path)
    publish_table(rejected, quarantine_table)
    return messages.sparkSession.table(quarantine_table)


# Entry points over a folder of input tables -----------------------------------------------


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "click_messages")


def load_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """The flattened clickstream of every message under ``root``."""
    return flatten_clickstream(_messages(spark, root).select("key", "value"))


def _runner(metric):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return metric(load_clickstream(spark, root))
    run.__name__ = f"run_{metric.__name__}"
    run.__doc__ = f"{metric.__name__} over the click messages under ``root``."
    return run


run_flatten_clickstream = load_clickstream
run_booking_conversion = _runner(booking_conversion)
run_users_by_os = _runner(users_by_os)
run_conversion_by_os = _runner(conversion_by_os)
run_daily_active_users = _runner(daily_active_users)
run_approx_daily_active_users = _runner(approx_daily_active_users)
run_click_funnel_daily = _runner(click_funnel_daily)


def run_click_sessions(spark: SparkSession, root: str) -> DataFrame:
    return click_sessions(flatten_clickstream(deduplicate_messages(_messages(spark, root))))


def run_click_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return click_arrival_lag(_messages(spark, root))


def run_clickstream_dedup(spark: SparkSession, root: str) -> DataFrame:
    return deduplicate_messages(_messages(spark, root))


def run_clickstream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(_messages(spark, root))


def run_store_validated(spark: SparkSession, root: str, valid_path: str | None = None) -> DataFrame:
    """Separates the messages under ``root``: usable rows to ``valid_path`` (a new folder in the
    checkpoint area when not given), the others to the table ``clickstream_quarantine``."""
    from quayside.session import work_dir
    return store_validated(_messages(spark, root), valid_path or work_dir(spark, "valid-clicks", create=False), "clickstream_quarantine")


def run_customer_360(spark: SparkSession, root: str) -> DataFrame:
    from quayside.plans.bookings import customer_360, load_typed_bookings
    return customer_360(load_typed_bookings(spark, root), with_actions(load_clickstream(spark, root)))


def run_press_to_pickup(spark: SparkSession, root: str) -> DataFrame:
    from quayside.plans.bookings import load_typed_bookings
    return press_to_pickup(load_typed_bookings(spark, root), load_clickstream(spark, root))


def run_click_page_flow(spark: SparkSession, root: str) -> DataFrame:
    """The page flow of the whole app visits in the table ``click_journeys`` under ``root``."""
    use_utc(spark)
    return click_page_flow(read_table(spark, root, "click_journeys"))
