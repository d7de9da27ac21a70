"""Headerless CSV and JSON-lines files: the interchange formats of the extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   timestamp_format: str | None = None, line_breaks_in_fields: bool = False) -> DataFrame:
    """Reads every file of a headerless CSV folder by position into ``schema``.

    Empty fields and fields that do not parse as their declared type read as
    null; the job never fails on a bad field. Quoted fields may hold the
    separator and quotes. Line breaks in quoted fields need ``line_breaks_in_fields``,
    which makes one task read each file from end to end; without it, large files split.
    """
    reader = (spark.read.schema(schema).option("header", "false").option("sep", sep)
              .option("mode", "PERMISSIVE").option("multiLine", str(line_breaks_in_fields).lower()).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                     line_breaks_in_fields: bool = False) -> DataFrame:
    """Reads a headerless CSV folder with every column as text, named by position."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return read_csv_typed(spark, path, schema, sep, line_breaks_in_fields=line_breaks_in_fields)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", line_breaks_in_fields: bool = False) -> DataFrame:
    """Reads a headerless CSV folder and lets Spark infer column types (``_c0``, ``_c1``, ...).

    Inference costs an extra pass over the data and can guess wrong; the jobs use
    declared schemas. This is for exploring an unknown extract.
    """
    return (spark.read.option("header", "false").option("sep", sep).option("inferSchema", "true")
            .option("multiLine", str(line_breaks_in_fields).lower()).option("escape", '"').csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False, sep: str = ",") -> None:
    """Replaces the folder ``path`` with headerless CSV in ``df``'s column order.

    Values with separators, quotes or line breaks are quoted and surrounding
    spaces are kept. Null is written as an empty field and an empty string as ``""``; the
    readers above read both as null.
    ``single_file`` asks for one part file: the rows are repartitioned to a single
    writer, but everything before the write stays parallel.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite").option("header", "false").option("sep", sep).option("escape", '"')
     .option("quoteAll", "false").option("emptyValue", '""').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a JSON-lines folder. A folder written by a streaming file sink is read
    through its commit log, so only committed files count."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replaces the folder ``path`` with JSON-lines files."""
    df.write.mode("overwrite").json(path)
