"""The ATM warehouse: a flat transaction extract to a star schema.

Four dimensions (location, card type, date, ATM) and a transaction fact. Every
surrogate key is dense (1..N) and follows a total sort order of the table's own
columns, so the same input always gives the same keys, whatever its order or
partitioning. Natural keys are matched null-safely: a null zip code is a value
like any other and still finds its location key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.time import hour_start
from quayside.operators.keys import with_dense_key
from quayside.operators.lookup import lookup_key
from quayside.operators.ranking import top_n
from quayside.schemas import ATM_ADDRESS, FACT_ATTRIBUTES
from quayside.session import use_utc
from quayside.sources.tables import read_table

LOCATION_COLUMNS = ["location", "streetname", "street_number", "zipcode", "lat", "lon"]
DATE_PARTS = ["year", "month", "day", "hour", "weekday"]
DATE_ORDER = ["year", "full_date_time", "month", "day", "hour", "weekday"]
ATM_ORDER = ["atm_number", "atm_manufacturer", "atm_location_id"]
FACT_ORDER = ["card_type_id", "date_id", "atm_id", "weather_loc_id", *FACT_ATTRIBUTES]
ADDRESS_TO_LOCATION = dict(zip(ATM_ADDRESS, LOCATION_COLUMNS))


@dataclass
class Star:
    """The five tables of the ATM star schema."""

    dim_location: DataFrame
    dim_card_type: DataFrame
    dim_date: DataFrame
    dim_atm: DataFrame
    fact_atm_trans: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_location": self.dim_location, "dim_card_type": self.dim_card_type,
                "dim_date": self.dim_date, "dim_atm": self.dim_atm, "fact_atm_trans": self.fact_atm_trans}


def build_dimension(rows: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Distinct rows numbered 1..N by ``order_by`` (nulls first), key column first."""
    return with_dense_key(rows.distinct(), key, order_by)


def atm_addresses(tx: DataFrame) -> DataFrame:
    """Distinct ATM addresses, ``atm_`` prefix dropped: the location dimension's rows before numbering."""
    return tx.select(*[F.col(a).alias(c) for a, c in ADDRESS_TO_LOCATION.items()]).distinct()


def dim_location(tx: DataFrame) -> DataFrame:
    """Distinct ATM addresses, keyed in address order."""
    return with_dense_key(atm_addresses(tx), "location_id", LOCATION_COLUMNS)


def dim_card_type(tx: DataFrame) -> DataFrame:
    """Distinct card types, null included, keyed in code-point order."""
    return build_dimension(tx.select("card_type"), "card_type_id", ["card_type"])


def observed_hours(tx: DataFrame) -> DataFrame:
    """Distinct hours as given, with their UTC start time: the date dimension's rows before numbering."""
    hours = tx.select(*DATE_PARTS).distinct()
    return hours.select(hour_start("year", "month", "day", "hour").alias("full_date_time"), *DATE_PARTS)


def dim_date(tx: DataFrame) -> DataFrame:
    """Distinct observed hours with their UTC start time; not a dense calendar.

    ``January`` and ``Jan`` are different rows with the same time. Keys follow
    year, then time, then the parts as given.
    """
    return with_dense_key(observed_hours(tx), "date_id", DATE_ORDER)


def dim_atm(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (ATM number, manufacturer, address) with the address's location key.

    An ATM that moved has one row per address. Keys follow the ATM number as text
    (``"10"`` before ``"2"``), then manufacturer, then location key.
    """
    return with_dense_key(located_atms(tx, locations), "atm_id", ATM_ORDER)


def fact_atm_trans(tx: DataFrame, locations: DataFrame, card_types: DataFrame, dates: DataFrame,
                   atms: DataFrame, with_trans_id: bool = True) -> DataFrame:
    """Every transaction with four foreign keys and eleven attributes.

    Identical transactions stay separate rows. ``weather_loc_id`` is the location of
    the ATM's own address. ``trans_id`` numbers the rows by the foreign keys and
    then the attributes, so fully identical rows are the only ties and the table
    is determined by its input.
    """
    keyed = lookup_key(tx, locations, ADDRESS_TO_LOCATION, "location_id", "weather_loc_id")
    keyed = lookup_key(keyed, atms, {"atm_id": "atm_number", "atm_manufacturer": "atm_manufacturer",
                                     "weather_loc_id": "atm_location_id"}, "atm_id", "__atm_key")
    keyed = lookup_key(keyed, dates, {p: p for p in DATE_PARTS}, "date_id", "date_id")
    keyed = lookup_key(keyed, card_types, {"card_type": "card_type"}, "card_type_id", "card_type_id")
    fact = keyed.select(F.col("__atm_key").alias("atm_id"), "weather_loc_id", "date_id", "card_type_id",
                        *FACT_ATTRIBUTES)
    if not with_trans_id:
        return fact
    return with_dense_key(fact, "trans_id", FACT_ORDER)


def build_dimensions(tx: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four dimensions: ``(locations, card_types, dates, atms)``.

    The location, card type and date dimensions do not depend on each other and
    are built by concurrent Spark jobs; the ATM dimension needs the locations.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        pending = [pool.submit(build, tx) for build in (dim_location, dim_card_type, dim_date)]
        locations, card_types, dates = [p.result() for p in pending]
    return locations, card_types, dates, dim_atm(tx, locations)


def build_star(tx: DataFrame, with_trans_id: bool = True) -> Star:
    """All five tables. Each dimension is materialised once by its key numbering and
    reused by the fact, so the keys in the fact are those of the dimensions."""
    locations, card_types, dates, atms = build_dimensions(tx)
    fact = fact_atm_trans(tx, locations, card_types, dates, atms, with_trans_id=with_trans_id)
    return Star(locations, card_types, dates, atms, fact)


def star_reconciliation(tx: DataFrame, star: Star) -> DataFrame:
    """Check report: row counts against the source, key uniqueness and orphan keys.

    Three passes, each reducing its input to a handful of numbers: the source for
    its row count and the four distinct natural-key counts; the fact, left-joined
    to the four dimension key columns (broadcast when small), for the count of
    missing or null keys per dimension; and each table grouped on its surrogate key
    for its row count and the number of key values seen more than once. The report
    is built from those numbers.
    """
    spark = tx.sparkSession
    dims = [
        ("dim_location", star.dim_location, "location_id", ATM_ADDRESS, "weather_loc_id", "location"),
        ("dim_card_type", star.dim_card_type, "card_type_id", ["card_type"], "card_type_id", "card_type"),
        ("dim_date", star.dim_date, "date_id", DATE_PARTS, "date_id", "date"),
        ("dim_atm", star.dim_atm, "atm_id", ["atm_id", "atm_manufacturer", *ATM_ADDRESS], "atm_id", "atm"),
    ]
    source = tx.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_distinct(F.struct(*natural)).alias(name) for name, _, _, natural, _, _ in dims]).first()

    fact = star.fact_atm_trans
    probe = fact.select("atm_id", "weather_loc_id", "date_id", "card_type_id")
    for _, dim, key, _, fact_key, label in dims:
        found = dim.select(F.col(key).alias(f"__{label}_key"), F.lit(True).alias(f"__{label}_found"))
        probe = probe.join(found, probe[fact_key] == found[f"__{label}_key"], "left")
    orphans = probe.agg(*[F.count_if(F.col(f"__{label}_found").isNull()).alias(label)
                          for *_, label in dims]).first()

    tables = [(name, dim, key) for name, dim, key, *_ in dims] + [("fact_atm_trans", fact, "trans_id")]
    stats = None
    for name, df, key in tables:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        one = per_key.agg(F.sum("n").cast("bigint").alias("rows"), F.count_if(F.col("n") > 1).alias("duplicates"))
        one = one.select(F.lit(name).alias("table"), "rows", "duplicates")
        stats = one if stats is None else stats.unionByName(one)
    by_table = {r["table"]: (r["rows"] or 0, r["duplicates"]) for r in stats.collect()}

    checks = [("source_rows", source["rows"], source["rows"]),
              ("fact_rows", source["rows"], by_table["fact_atm_trans"][0])]
    for name, *_ in dims:
        checks.append((f"{name}_rows", source[name], by_table[name][0]))
        checks.append((f"{name}_duplicate_keys", 0, by_table[name][1]))
    for *_, label in dims:
        checks.append((f"fact_orphans_{label}", 0, orphans[label]))
    checks.append(("fact_duplicate_trans_id", 0, by_table["fact_atm_trans"][1]))
    report = spark.createDataFrame([(c, int(e), int(a)) for c, e, a in checks],
                                   "check string, expected bigint, actual bigint")
    return report.withColumn("passed", F.col("expected") == F.col("actual"))


# Analyses ------------------------------------------------------------------------------
#
# The fact keeps every source row and copies its attributes unchanged, and each
# dimension attribute reached through a key equals the source's own column. The
# analyses therefore group the extract directly: the result is the star's, and
# the four lookups and the key numbering are not needed to compute it.


def _amount_sum():
    return F.sum("transaction_amount").cast("bigint")


def activity_by_weather(tx: DataFrame) -> DataFrame:
    """Transactions, amounts and message-raising transactions per weather condition."""
    return tx.groupBy("weather_main").agg(
        F.count(F.lit(1)).alias("transactions"),
        _amount_sum().alias("total_amount"),
        F.try_divide(F.sum("transaction_amount").cast("double"), F.count("transaction_amount")).alias("average_amount"),
        F.count("message_code").alias("error_transactions"),
    )


def hourly_profile(tx: DataFrame) -> DataFrame:
    """Transactions and withdrawn amount per weekday and hour of day."""
    return tx.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("transactions"),
                                              _amount_sum().alias("total_amount"))


def message_rate_by_manufacturer(tx: DataFrame) -> DataFrame:
    """Share of transactions that raised an ATM message, per manufacturer and status."""
    agg = tx.groupBy("atm_manufacturer", "atm_status").agg(
        F.count(F.lit(1)).alias("transactions"), F.count("message_code").alias("with_message"))
    return agg.withColumn("message_rate", F.try_divide(F.col("with_message").cast("double"), F.col("transactions")))


def top_atms_by_amount(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ATMs (number and manufacturer) with the largest withdrawn total."""
    per_atm = tx.groupBy(F.col("atm_id").alias("atm_number"), "atm_manufacturer").agg(
        _amount_sum().alias("total_amount"), F.count(F.lit(1)).alias("transactions"))
    order = [F.col("total_amount").desc_nulls_last(), F.col("atm_number").asc_nulls_last(),
             F.col("atm_manufacturer").asc_nulls_last()]
    return top_n(per_atm, n, order)


def daily_volume(tx: DataFrame) -> DataFrame:
    """Withdrawals and amount per calendar day (of the assembled hour) and card type."""
    day = F.to_date(hour_start("year", "month", "day", "hour")).alias("day_date")
    return tx.groupBy(day, "card_type").agg(F.count(F.lit(1)).alias("transactions"),
                                            _amount_sum().alias("total_amount"))


def located_atms(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (ATM number, manufacturer, location key): the ATM dimension's rows before numbering."""
    atms = tx.select("atm_id", "atm_manufacturer", *ATM_ADDRESS).distinct()
    located = lookup_key(atms, locations, ADDRESS_TO_LOCATION, "location_id", "atm_location_id")
    return located.select(F.col("atm_id").alias("atm_number"), "atm_manufacturer", "atm_location_id")


def moved_atms(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """ATMs seen at two or more addresses, with those addresses' location keys ascending.

    The key lists come from the distinct (ATM, address) rows, so a list is as long
    as the ATM's number of addresses. Transactions are counted per ATM in a
    separate partial aggregation and joined on the few moved ATMs.
    """
    per_atm = located_atms(tx, locations).groupBy("atm_number", "atm_manufacturer").agg(
        F.count(F.lit(1)).alias("addresses"), F.sort_array(F.collect_list("atm_location_id")).alias("location_ids"))
    moved = per_atm.where(F.col("addresses") >= 2)
    counts = tx.groupBy(F.col("atm_id").alias("atm_number"), "atm_manufacturer").agg(
        F.count(F.lit(1)).alias("transactions"))
    on = [moved["atm_number"].eqNullSafe(counts["atm_number"]),
          moved["atm_manufacturer"].eqNullSafe(counts["atm_manufacturer"])]
    return moved.join(counts, on, "left").select(
        moved["atm_number"], moved["atm_manufacturer"], "addresses", "location_ids", "transactions")


def atm_location_history(tx: DataFrame, locations: DataFrame) -> DataFrame:
    """The stays of each ATM: at which address it stood, from its first hour there until the next stay.

    An ATM that returns to an address begins a new stay; hours without transactions do not
    end one. Rows without a valid time are left out. Transactions are first counted per ATM,
    hour and address, so that the windows over an ATM grow with its hours and not with its
    transactions.
    """
    timed = tx.select(F.col("atm_id").alias("atm_number"), "atm_manufacturer", *ATM_ADDRESS,
                      hour_start("year", "month", "day", "hour").alias("hour")).where(F.col("hour").isNotNull())
    counted = timed.groupBy("atm_number", "atm_manufacturer", *ATM_ADDRESS, "hour").agg(F.count(F.lit(1)).alias("transactions"))
    placed = lookup_key(counted, locations, ADDRESS_TO_LOCATION, "location_id", "location_id")
    atm = Window.partitionBy("atm_number", "atm_manufacturer")
    in_order = atm.orderBy("hour", "location_id")
    moved = ~F.col("location_id").eqNullSafe(F.lag("location_id").over(in_order))
    stays = placed.withColumn("__moved", moved.cast("int")).withColumn("__stay", F.sum("__moved").over(in_order)).groupBy(
        "atm_number", "atm_manufacturer", "__stay", "location_id").agg(
        F.min("hour").alias("valid_from"), F.sum("transactions").cast("bigint").alias("transactions"))
    return stays.select("atm_number", "atm_manufacturer", "location_id", "valid_from",
                        F.lead("valid_from").over(atm.orderBy("__stay")).alias("valid_to"), "transactions")


def star_analysis(fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str, str]],
                  by: list, measures: list) -> DataFrame:
    """Aggregates the fact by attributes of its dimensions.

    ``dimensions`` maps a name to ``(dimension, fact key, dimension key)``; each is
    left-joined to the fact on its key, so every fact row counts once. ``by`` and
    ``measures`` are columns over the joined rows. Dimensions are small next to the
    fact and are broadcast when under Spark's threshold, so the only shuffle is the
    aggregation, which pre-aggregates within each task.
    """
    joined = fact
    for name, (dim, fact_key, dim_key) in dimensions.items():
        renamed = dim.select(*[F.col(c).alias(f"{name}.{c}" if c != dim_key else f"__{name}_key")
                               for c in dim.columns])
        joined = joined.join(renamed, joined[fact_key] == renamed[f"__{name}_key"], "left")
    return joined.groupBy(*by).agg(*measures)


def location_monthly_volume(star: Star) -> DataFrame:
    """Transactions and withdrawn amount per ATM location name and month (first day)."""
    dates = star.dim_date.select("date_id", F.trunc(F.to_date("full_date_time"), "month").alias("month"))
    return star_analysis(
        star.fact_atm_trans,
        {"loc": (star.dim_location.select("location_id", "location"), "weather_loc_id", "location_id"),
         "date": (dates, "date_id", "date_id")},
        by=[F.col("`loc.location`").alias("location"), F.col("`date.month`").alias("month")],
        measures=[F.count(F.lit(1)).alias("transactions"),
                  F.sum("transaction_amount").cast("bigint").alias("total_amount")],
    )


def card_type_monthly_share(star: Star) -> DataFrame:
    """Per month (first day of the hour's date) and card type: transactions, amount,
    and each card type's share of the month's transactions and amount.

    The shares divide by month totals taken over the already aggregated rows, at
    most one per card type and month, so that window is small.
    """
    dates = star.dim_date.select("date_id", F.trunc(F.to_date("full_date_time"), "month").alias("month"))
    per_card = star_analysis(
        star.fact_atm_trans,
        {"card": (star.dim_card_type, "card_type_id", "card_type_id"), "date": (dates, "date_id", "date_id")},
        by=[F.col("`date.month`").alias("month"), F.col("`card.card_type`").alias("card_type")],
        measures=[F.count(F.lit(1)).alias("transactions"),
                  F.sum("transaction_amount").cast("bigint").alias("total_amount")],
    )
    month = Window.partitionBy("month")
    return per_card.select(
        "month", "card_type", "transactions", "total_amount",
        F.try_divide(F.col("transactions").cast("double"), F.sum("transactions").over(month)).alias("transaction_share"),
        F.try_divide(F.col("total_amount").cast("double"), F.sum("total_amount").over(month)).alias("amount_share"),
    )


# Entry points over a folder of input tables -----------------------------------------------


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "atm_transactions")


def run_dim_location(spark: SparkSession, root: str) -> DataFrame:
    return dim_location(load_transactions(spark, root))


def run_dim_card_type(spark: SparkSession, root: str) -> DataFrame:
    return dim_card_type(load_transactions(spark, root))


def run_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(load_transactions(spark, root))


def run_dim_atm(spark: SparkSession, root: str) -> DataFrame:
    tx = load_transactions(spark, root)
    return dim_atm(tx, dim_location(tx))


def run_fact_atm_trans(spark: SparkSession, root: str) -> DataFrame:
    return build_star(load_transactions(spark, root)).fact_atm_trans


def run_star_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    tx = load_transactions(spark, root)
    return star_reconciliation(tx, build_star(tx))


def run_moved_atms(spark: SparkSession, root: str) -> DataFrame:
    tx = load_transactions(spark, root)
    return moved_atms(tx, dim_location(tx))


def run_atm_location_history(spark: SparkSession, root: str) -> DataFrame:
    tx = load_transactions(spark, root)
    return atm_location_history(tx, dim_location(tx))


def _runner(analysis):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return analysis(load_transactions(spark, root))
    run.__name__ = f"run_{analysis.__name__}"
    run.__doc__ = f"{analysis.__name__} over the ATM extract under ``root``."
    return run


run_activity_by_weather = _runner(activity_by_weather)
run_hourly_profile = _runner(hourly_profile)
run_message_rate_by_manufacturer = _runner(message_rate_by_manufacturer)
run_top_atms_by_amount = _runner(top_atms_by_amount)
run_daily_volume = _runner(daily_volume)


def run_location_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Builds the dimensions and the keyed fact (its own numbering is not needed) and
    aggregates the fact by location and month."""
    return location_monthly_volume(build_star(load_transactions(spark, root), with_trans_id=False))


def run_card_type_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Card type shares per month, from the star built over the extract under ``root``."""
    return card_type_monthly_share(build_star(load_transactions(spark, root), with_trans_id=False))
