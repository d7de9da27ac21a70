"""Ride bookings: a text extract of the operational table to typed bookings and the
business questions asked of them.

All metrics are aggregations over :func:`typed_bookings`. Each groups on a small
key (date, customer, driver, ...) and Spark pre-aggregates within every task
before the shuffle, so the heavy corporate account is a single partial row per
task rather than a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import decimal_text, normalised, strip_ws
from quayside.functions.time import parse_strict_timestamp
from quayside.operators.ranking import top_n
from quayside.schemas import BOOKING_COLUMNS
from quayside.session import use_utc
from quayside.sources.tables import read_table

MONEY = T.DecimalType(12, 2)

_TYPES = {
    "customer_id": "bigint", "driver_id": "bigint",
    "pickup_lat": "double", "pickup_lon": "double", "drop_lat": "double", "drop_lon": "double",
    "trip_fare": MONEY, "tip_amount": MONEY,
    "customer_rating_by_driver": "int", "rating_by_customer": "int", "passenger_count": "int",
}
_TIMES = ("pickup_timestamp", "drop_timestamp")


def _typed(name: str) -> Column:
    text = strip_ws(name)
    if name in _TIMES:
        return parse_strict_timestamp(text).alias(name)
    if name in _TYPES:
        return (decimal_text(text) if _TYPES[name] == "double" else text).try_cast(_TYPES[name]).alias(name)
    return F.col(name)


def typed_rows(extract: DataFrame) -> DataFrame:
    """Every extract row with numbers and times parsed from text, as in :func:`typed_bookings`, copies included."""
    return extract.select(*[_typed(c) for c in BOOKING_COLUMNS])


def typed_bookings(extract: DataFrame) -> DataFrame:
    """One row per booking id with numbers and times parsed from text, plus ``trip_date``.

    Repeated extract rows (overlapping extracts) count once. Text is trimmed before
    parsing and a value that does not parse becomes null; no row is dropped.
    Times must be exactly ``yyyy-MM-dd HH:mm:ss`` with a valid date and are UTC.
    ``trip_date`` is the pickup date, so a ride past midnight counts on the day it began.
    """
    # Copies are identical, so typing before the dedup gives the same rows and
    # shuffles numbers and times instead of their longer text.
    typed = typed_rows(extract).dropDuplicates(["booking_id"])
    return typed.withColumn("trip_date", F.to_date("pickup_timestamp"))


def _money_sum(col: str) -> Column:
    return F.sum(col).cast(T.DecimalType(22, 2))


def _mean(col: str) -> Column:
    """Exact mean as a double: the exact sum divided by the count of non-null values."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def daily_bookings(typed: DataFrame) -> DataFrame:
    """Bookings per pickup date; unparseable pickup times form the null-date group."""
    return typed.groupBy("trip_date").agg(F.count(F.lit(1)).alias("total_bookings"))


def drivers_per_customer(typed: DataFrame) -> DataFrame:
    """Different drivers each customer rode with (null customer ids form one group)."""
    return typed.groupBy("customer_id").agg(F.count_distinct("driver_id").alias("drivers"))


def rides_per_customer(typed: DataFrame) -> DataFrame:
    """Bookings per customer (null customer ids form one group)."""
    return typed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rides"))


def trips_by_cab_color(typed: DataFrame) -> DataFrame:
    """Trips per cab colour, colours compared trimmed and lower-cased."""
    return typed.groupBy(normalised("cab_color").alias("cab_color")).agg(F.count(F.lit(1)).alias("trips"))


def daily_tips(typed: DataFrame) -> DataFrame:
    """Exact tip totals per pickup date; amounts are not converted between currencies."""
    return typed.groupBy("trip_date").agg(_money_sum("tip_amount").alias("total_tips"))


def low_ratings_by_month(typed: DataFrame, below: int = 2) -> DataFrame:
    """Bookings rated below ``below`` by the customer, per pickup month (first day)."""
    low = typed.where(F.col("rating_by_customer") < F.lit(below))
    return low.groupBy(F.trunc("trip_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("low_rated_bookings"))


def bookings_by_period(typed: DataFrame) -> DataFrame:
    """Daily, weekly (Monday start) and monthly booking counts in one result.

    Each booking is expanded into its three periods and one aggregation counts them
    all, so the bookings are read and shuffled once.
    """
    rows = typed.where(F.col("pickup_timestamp").isNotNull())
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("trip_date").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.date_trunc("week", "trip_date").cast("date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("trip_date", "month").alias("period_start")),
    )
    expanded = rows.select(F.inline(periods))
    return expanded.groupBy("grain", "period_start").agg(F.count(F.lit(1)).alias("total_bookings"))


def bookings_by_os(typed: DataFrame) -> DataFrame:
    """Bookings per phone operating system, names trimmed and lower-cased."""
    return typed.groupBy(normalised("customer_phone_os_version").alias("os")).agg(
        F.count(F.lit(1)).alias("total_bookings"))


def average_fare(typed: DataFrame) -> DataFrame:
    """Bookings with a fare and their exact average fare, per currency."""
    return typed.groupBy("currency_code").agg(F.count("trip_fare").alias("bookings"),
                                              _mean("trip_fare").alias("average_fare"))


def total_tips(typed: DataFrame) -> DataFrame:
    """Exact tip total and the number of tipped bookings, per currency."""
    return typed.groupBy("currency_code").agg(
        _money_sum("tip_amount").alias("total_tips"),
        F.count_if(F.col("tip_amount") > F.lit(0)).alias("tipped_bookings"))


def customer_ride_summary(typed: DataFrame) -> DataFrame:
    """Per customer: rides, drivers, spend, tips, average rating given and active period."""
    return typed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_distinct("driver_id").alias("drivers"),
        _money_sum("trip_fare").alias("total_fare"),
        _money_sum("tip_amount").alias("total_tips"),
        _mean("rating_by_customer").alias("average_rating_given"),
        F.min("pickup_timestamp").alias("first_pickup"),
        F.max("pickup_timestamp").alias("last_pickup"),
    )


def driver_performance(typed: DataFrame) -> DataFrame:
    """Per driver: rides, rated rides, average and low ratings, tips and customers."""
    return typed.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("rating_by_customer").alias("rated_rides"),
        _mean("rating_by_customer").alias("average_rating"),
        F.count_if(F.col("rating_by_customer") < F.lit(2)).alias("low_rated_rides"),
        _money_sum("tip_amount").alias("total_tips"),
        F.count_distinct("customer_id").alias("customers"),
    )


def trip_duration_stats(typed: DataFrame) -> DataFrame:
    """Per pickup date: trips with valid times, and their mean and longest duration in minutes."""
    seconds = F.unix_seconds("drop_timestamp") - F.unix_seconds("pickup_timestamp")
    rows = typed.where(F.col("pickup_timestamp").isNotNull() & F.col("drop_timestamp").isNotNull()
                       & (F.col("drop_timestamp") >= F.col("pickup_timestamp")))
    durations = rows.select("trip_date", seconds.alias("seconds"))
    agg = durations.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"), F.sum("seconds").alias("__total"),
                                             F.max("seconds").alias("__longest"))
    # Whole seconds sum exactly, so the mean is the same whatever order tasks add them in.
    return agg.select("trip_date", "trips",
                      (F.col("__total").cast("double") / F.col("trips") / F.lit(60.0)).alias("average_minutes"),
                      (F.col("__longest") / F.lit(60.0)).alias("max_minutes"))


def booking_hour_heatmap(typed: DataFrame) -> DataFrame:
    """Bookings and exact average fare per ISO weekday (1 = Monday) and pickup hour."""
    rows = typed.where(F.col("pickup_timestamp").isNotNull())
    return rows.groupBy((F.weekday("trip_date") + F.lit(1)).alias("weekday"),
                        F.hour("pickup_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("bookings"), _mean("trip_fare").alias("average_fare"))


def top_customers_by_rides(typed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most rides, ties broken by customer id."""
    rides = rides_per_customer(typed.where(F.col("customer_id").isNotNull()))
    return top_n(rides, n, [F.col("rides").desc(), F.col("customer_id").asc()])


def rides_per_customer_by_month(typed: DataFrame) -> DataFrame:
    """Per pickup month: rides, distinct riding customers, and first-time customers.

    A customer is new in the month of their earliest pickup. Both distinct counts
    come from one (month, customer) aggregate.
    """
    rows = typed.where(F.col("customer_id").isNotNull() & F.col("pickup_timestamp").isNotNull())
    per_customer_month = rows.groupBy(F.trunc("trip_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("rides"))
    # At most one row per customer and month remains, so this window is small per customer.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = per_customer_month.withColumn("first_month", first_month)
    return tagged.groupBy("month").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
    )


def fare_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pickup month: bookings with a fare, and approximate 50th, 90th and 99th
    percentile fares (all currencies together). Rank error is at most ``n / accuracy``."""
    rows = typed.where(F.col("trip_fare").isNotNull() & F.col("pickup_timestamp").isNotNull())
    agg = rows.groupBy(F.trunc("trip_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx(F.col("trip_fare").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return agg.select("month", "bookings", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def bookings_by_currency_month(typed: DataFrame) -> DataFrame:
    """Per currency and pickup month (first day): bookings, exact fare and tip totals and
    the exact average fare. Currencies are kept apart, never converted."""
    rows = typed.where(F.col("pickup_timestamp").isNotNull())
    return rows.groupBy("currency_code", F.trunc("trip_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), _money_sum("trip_fare").alias("total_fare"),
        _money_sum("tip_amount").alias("total_tips"), _mean("trip_fare").alias("average_fare"))


# Change records ---------------------------------------------------------------------------


def rider_retention(typed: DataFrame) -> DataFrame:
    """Per month of customers' first rides and later month: how many of them rode again, and how often.

    Rides without a customer or pickup time do not count. Rides are first counted per
    customer and month, so the windows hold a few months of one customer, and then one row
    per pair of months.
    """
    month = F.trunc("trip_date", "month").alias("ride_month")
    monthly = typed.where(F.col("customer_id").isNotNull() & F.col("trip_date").isNotNull()).groupBy("customer_id", month).agg(
        F.count(F.lit(1)).alias("rides"))
    cohorts = monthly.withColumn("cohort_month", F.min("ride_month").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort_month", "ride_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("rides").alias("rides"))
    everyone = F.max(F.when(F.col("ride_month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", everyone).select(
        "cohort_month", "ride_month", "cohort_customers", "active_customers", "rides",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def peak_rides_underway(typed: DataFrame) -> DataFrame:
    """Per UTC date: the most rides underway at one moment, and the first moment with so many.

    A ride is underway from its pickup up to, but not including, its drop, on every date in
    between; rides without both times, or that end before they begin, do not count. Starts
    and ends are added up per second first, so the running count of a date goes over at most
    86,400 rows, however many rides it has.
    """
    rides = typed.where(F.col("drop_timestamp") > F.col("pickup_timestamp")).select("pickup_timestamp", "drop_timestamp", F.explode(F.sequence(
        F.to_date("pickup_timestamp"), F.to_date(F.col("drop_timestamp") - F.expr("INTERVAL 1 SECOND")))).alias("ride_date"))
    start = F.greatest("pickup_timestamp", F.col("ride_date").cast("timestamp"))
    steps = rides.select("ride_date", F.inline(F.array(
        F.struct(start.alias("moment"), F.lit(1).alias("step")), F.struct(F.col("drop_timestamp").alias("moment"), F.lit(-1).alias("step")))))
    moments = steps.where(F.to_date("moment") == F.col("ride_date")).groupBy("ride_date", "moment").agg(F.sum("step").alias("step"))
    underway = F.sum("step").over(Window.partitionBy("ride_date").orderBy("moment"))
    best = F.max(F.struct("underway", (-F.unix_seconds("moment")).alias("before"), "moment"))
    return moments.withColumn("underway", underway).groupBy("ride_date").agg(best.alias("best")).select(
        "ride_date", F.col("best.underway").alias("peak_rides"), F.col("best.moment").alias("peak_start"))


def apply_booking_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merges change records into a bookings table: the newest version per booking wins.

    ``current`` holds the 19 text columns and, if it was merged before,
    ``last_change_seq``. For each booking the row with the greatest change sequence
    is kept, a snapshot row counting as older than any change, so new bookings are
    added, changed ones replaced and the rest left as they are. Applying the same
    changes again, or in several batches in sequence order, gives the same table.
    One aggregation on booking id does the merge; it needs no join.
    """
    seq = "last_change_seq"
    base = current if seq in current.columns else current.withColumn(seq, F.lit(None).cast("bigint"))
    versions = base.select(*BOOKING_COLUMNS, seq).unionByName(
        changes.select(*BOOKING_COLUMNS, F.col("change_seq").cast("bigint").alias(seq)))
    rest = [c for c in BOOKING_COLUMNS if c != "booking_id"]
    order = F.coalesce(F.col(seq), F.lit(-(2 ** 63)))
    newest = versions.groupBy("booking_id").agg(F.max(F.struct(order.alias("__o"), seq, *rest)).alias("__v"))
    return newest.select("booking_id", *[F.col("__v")[c].alias(c) for c in rest], F.col("__v")[seq].alias(seq))


def customer_360(typed: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per customer id seen in bookings or clicks: rides and spend next to visits,
    presses, conversion and rides per press.

    Both sides are aggregated per customer first, so only one row per customer
    and side reaches the full outer join.
    """
    rides = typed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rides"), _money_sum("trip_fare").alias("total_fare"))
    behaviour = clicks.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").cast("bigint").alias("customer_id")).agg(
        F.count_if("is_visit").alias("visits"), F.count_if("is_press").alias("presses"))
    both = rides.join(behaviour, "customer_id", "full")
    return both.select(
        "customer_id",
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        "total_fare",
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("presses", F.lit(0)).cast("bigint").alias("presses"),
        F.try_divide(F.coalesce("presses", F.lit(0)).cast("double"), F.col("visits")).alias("conversion_ratio"),
        F.try_divide(F.coalesce("rides", F.lit(0)).cast("double"), F.col("presses")).alias("rides_per_press"),
    )


# Entry points over a folder of input tables -----------------------------------------------


def load_typed_bookings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return typed_bookings(read_table(spark, root, "bookings"))


def _runner(metric):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return metric(load_typed_bookings(spark, root))
    run.__name__ = f"run_{metric.__name__}"
    run.__doc__ = f"{metric.__name__} over the bookings table under ``root``."
    return run


run_typed_bookings = load_typed_bookings
run_daily_bookings = _runner(daily_bookings)
run_drivers_per_customer = _runner(drivers_per_customer)
run_rides_per_customer = _runner(rides_per_customer)
run_trips_by_cab_color = _runner(trips_by_cab_color)
run_daily_tips = _runner(daily_tips)
run_low_ratings_by_month = _runner(low_ratings_by_month)
run_bookings_by_period = _runner(bookings_by_period)
run_bookings_by_os = _runner(bookings_by_os)
run_average_fare = _runner(average_fare)
run_total_tips = _runner(total_tips)
run_customer_ride_summary = _runner(customer_ride_summary)
run_driver_performance = _runner(driver_performance)
run_trip_duration_stats = _runner(trip_duration_stats)
run_booking_hour_heatmap = _runner(booking_hour_heatmap)
run_top_customers_by_rides = _runner(top_customers_by_rides)
run_rides_per_customer_by_month = _runner(rides_per_customer_by_month)
run_fare_quantiles = _runner(fare_quantiles)
run_bookings_by_currency_month = _runner(bookings_by_currency_month)
run_rider_retention = _runner(rider_retention)
run_peak_rides_underway = _runner(peak_rides_underway)


def run_bookings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The bookings snapshot (one row per booking id) with all change records applied."""
    use_utc(spark)
    return apply_booking_changes(read_table(spark, root, "bookings"), read_table(spark, root, "booking_updates"))


def run_daily_bookings_current(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings after the change records are merged."""
    return daily_bookings(typed_bookings(run_bookings_upsert(spark, root)))
