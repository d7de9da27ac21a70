"""Standalone warehouse jobs: load the star from an extract, export it as CSV, and
load exported files into typed catalog tables."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.time import month_number
from quayside.operators.keys import with_dense_key
from quayside.plans.warehouse import ATM_ORDER, DATE_ORDER, DATE_PARTS, FACT_ORDER, LOCATION_COLUMNS, Star, atm_addresses, build_star, \
    fact_atm_trans, load_transactions, located_atms, observed_hours, star_reconciliation
from quayside.schemas import ATM_TRANSACTIONS, FACT_ATTRIBUTES, STAR_SCHEMAS
from quayside.session import build_session, use_utc, work_dir
from quayside.sources.catalog import create_table
from quayside.sources.files import read_csv_typed, write_csv


def _ordered(star: Star) -> dict[str, DataFrame]:
    """Each table with its columns in export order."""
    return {name: df.select(*[f.name for f in STAR_SCHEMAS[name].fields]) for name, df in star.tables().items()}


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star(spark: SparkSession, extract: str | DataFrame, out_root: str, fmt: str = "parquet",
              line_breaks_in_fields: bool = False) -> DataFrame:
    """The whole warehouse job.

    Reads the extract (a headerless CSV folder, by the declared 34-column schema,
    or an already loaded DataFrame), builds the four dimensions and the fact,
    writes each table to ``out_root/<table>`` replacing earlier output, writes the
    reconciliation report to ``out_root/star_reconciliation``, and returns
    ``table_name, row_count`` counted from the written tables. The dimensions are
    materialised once, so the fact's keys are those written in the dimensions.
    ``line_breaks_in_fields`` is for extracts whose quoted fields hold line breaks; their
    files cannot be split.
    """
    use_utc(spark)
    tx = read_csv_typed(spark, extract, ATM_TRANSACTIONS, line_breaks_in_fields=line_breaks_in_fields) if isinstance(extract, str) else extract
    star = build_star(tx)
    tables = _ordered(star)
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
    star_reconciliation(tx, star).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/star_reconciliation")
    written = {name: (read_csv_typed(spark, f"{out_root.rstrip('/')}/{name}", STAR_SCHEMAS[name], line_breaks_in_fields=True) if fmt == "csv"
                      else spark.read.format(fmt).load(f"{out_root.rstrip('/')}/{name}")) for name in tables}
    return _counts(written)


def _append_members(members: DataFrame, path: str, natural: list[str], key: str, order_by: list[str]) -> DataFrame:
    """Appends to the table at ``path`` the members it lacks, numbered on from its highest key."""
    spark, schema = members.sparkSession, STAR_SCHEMAS[path.rsplit("/", 1)[-1]]
    stored = spark.read.schema(schema).parquet(path)
    known = stored.select(*[F.col(c).alias(f"__{c}") for c in natural])
    missing = members.join(known, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in natural], "left_anti")
    _append_numbered(missing, path, stored, key, order_by)
    return spark.read.schema(schema).parquet(path)


def _append_numbered(rows: DataFrame, path: str, stored: DataFrame, key: str, order_by: list[str]) -> None:
    highest = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = with_dense_key(rows, key, order_by).withColumn(key, F.col(key) + F.lit(highest))
    numbered.select(*stored.columns).write.mode("append").parquet(path)


def append_star(spark: SparkSession, extract: str | DataFrame, root: str) -> DataFrame:
    """Adds a later extract to the star that :func:`load_star` stored under ``root`` as Parquet.

    Members that the dimensions hold keep their keys; new ones are numbered on, and so are
    the new transactions. Only the new extract and the stored star are read, and nothing
    stored is rewritten. The fact is written last: a load that stopped before it can be
    repeated. ``root/star_append_checks`` (replaced) tells for each table whether its keys
    are dense and for the fact whether every new row is there with all its keys. Returns
    the fact table.
    """
    use_utc(spark)
    root = root.rstrip("/")
    tx = read_csv_typed(spark, extract, ATM_TRANSACTIONS) if isinstance(extract, str) else extract
    locations = _append_members(atm_addresses(tx), f"{root}/dim_location", LOCATION_COLUMNS, "location_id", LOCATION_COLUMNS)
    cards = _append_members(tx.select("card_type").distinct(), f"{root}/dim_card_type", ["card_type"], "card_type_id", ["card_type"])
    dates = _append_members(observed_hours(tx), f"{root}/dim_date", DATE_PARTS, "date_id", DATE_ORDER)
    atms = _append_members(located_atms(tx, locations), f"{root}/dim_atm", ATM_ORDER, "atm_id", ATM_ORDER)

    path, schema = f"{root}/fact_atm_trans", STAR_SCHEMAS["fact_atm_trans"]
    stored = spark.read.schema(schema).parquet(path)
    before, added = stored.count(), tx.count()
    _append_numbered(fact_atm_trans(tx, locations, cards, dates, atms, with_trans_id=False), path, stored, "trans_id", FACT_ORDER)
    fact = spark.read.schema(schema).parquet(path)

    keyed = {"dim_location": (locations, "location_id"), "dim_card_type": (cards, "card_type_id"), "dim_date": (dates, "date_id"),
             "dim_atm": (atms, "atm_id"), "fact_atm_trans": (fact, "trans_id")}
    checks = []
    for name, (table, key) in keyed.items():
        rows, distinct, last = table.agg(F.count(F.lit(1)), F.count_distinct(key), F.max(key)).first()
        checks.append((f"{name}_keys_dense", rows, distinct if distinct == (last or 0) else -1))
    missing = fact.where(" OR ".join(f"{key} IS NULL" for key in ("atm_id", "weather_loc_id", "date_id", "card_type_id"))).count()
    checks += [("fact_rows", before + added, fact.count()), ("fact_missing_keys", 0, missing)]
    report = spark.createDataFrame(checks, "check string, expected bigint, actual bigint")
    report.withColumn("passed", F.col("expected") == F.col("actual")).write.mode("overwrite").parquet(f"{root}/star_append_checks")
    return fact.select("trans_id", "atm_id", "weather_loc_id", "date_id", "card_type_id", *FACT_ATTRIBUTES)


def run_star_append(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Loads January to June of the extract under ``root`` into an empty star, then appends the rest."""
    tx, out_root = load_transactions(spark, root), out_root or work_dir(spark, "star", create=False)
    early = F.coalesce(month_number("month") <= 6, F.lit(False))
    load_star(spark, tx.where(early), out_root)
    return append_star(spark, tx.where(~early), out_root)


def _comparable(df: DataFrame) -> DataFrame:
    """Text columns with null and empty text made equal, as headerless CSV cannot tell them apart."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def export_star_csv(star: Star, root: str, single_file: bool = False) -> DataFrame:
    """Writes the five tables as headerless CSV, one folder each (replaced), reads each
    folder back by its declared schema and reports whether the rows survived.

    ``same_rows`` compares the written and read rows as multisets (``exceptAll``
    both ways), counting null and empty text as equal.
    """
    spark = star.fact_atm_trans.sparkSession
    reports = []
    for name, df in _ordered(star).items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path, single_file=single_file)
        back = read_csv_typed(spark, path, STAR_SCHEMAS[name], line_breaks_in_fields=True)
        a, b = _comparable(df), _comparable(back)
        differing = a.exceptAll(b).unionByName(b.exceptAll(a))
        sides = (df.select(F.lit(1).alias("side")).unionByName(back.select(F.lit(2).alias("side")))
                 .unionByName(differing.select(F.lit(3).alias("side"))))
        reports.append(sides.agg(
            F.count_if(F.col("side") == 1).alias("rows_written"),
            F.count_if(F.col("side") == 2).alias("rows_read"),
            (F.count_if(F.col("side") == 3) == 0).alias("same_rows"),
        ).select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "same_rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def load_warehouse_tables(spark: SparkSession, csv_root: str, database: str | None = None) -> DataFrame:
    """Creates a typed catalog table per star table (replacing any earlier one) and
    loads the exported CSV folder into it. Returns ``table_name, column_count, row_count``."""
    prefix = f"{database}." if database else ""
    rows = []
    for name, schema in STAR_SCHEMAS.items():
        table = f"{prefix}{name}"
        create_table(spark, table, _ddl(schema))
        read_csv_typed(spark, f"{csv_root.rstrip('/')}/{name}", schema, line_breaks_in_fields=True).write.insertInto(table, overwrite=True)
        rows.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(schema.fields)).alias("column_count"), "row_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def run_star_csv_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Builds the star from the ATM extract under ``root`` and round-trips it through CSV."""
    return export_star_csv(build_star(load_transactions(spark, root)), out_root or work_dir(spark, "star-csv"))


def run_warehouse_table_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Exports the star as CSV and loads the files into typed catalog tables."""
    csv_root = out_root or work_dir(spark, "star-csv")
    export_star_csv(build_star(load_transactions(spark, root)), csv_root).collect()
    return load_warehouse_tables(spark, csv_root)


def main(argv: list[str] | None = None) -> None:
    """``python -m quayside.plans.warehouse_jobs EXTRACT_DIR OUT_DIR [--format csv | --append]``"""
    parser = argparse.ArgumentParser(description="Build the ATM star schema from a headerless CSV extract.")
    parser.add_argument("extract")
    parser.add_argument("out_root")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--line-breaks-in-fields", action="store_true")
    parser.add_argument("--append", action="store_true", help="add the extract to the star stored in OUT_DIR")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.append:
        append_star(spark, args.extract, args.out_root)
        spark.read.parquet(f"{args.out_root.rstrip('/')}/star_append_checks").show(truncate=False)
        return
    load_star(spark, args.extract, args.out_root, args.format, args.line_breaks_in_fields).show(truncate=False)


if __name__ == "__main__":
    main()
