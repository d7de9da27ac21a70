"""Parsing JSON message bodies with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Parses ``text`` once into ``schema`` and adds two columns.

    ``name`` holds the parsed struct and ``name + "_ok"`` whether the text was one
    well-formed JSON object. Null or empty text, cut-off JSON, arrays and bare
    scalars are not objects, nor is an object followed by more text. All fields are
    text, so that a value of the wrong type cannot spoil its neighbours. Field names match exactly and case-sensitively, so a
    schema may hold two names that differ only in case; the struct therefore gets
    positional field names ``f0, f1, ...`` in schema order, which keeps such names
    apart under case-insensitive analysis. Use :func:`field` to read one.
    """
    positional = T.StructType([T.StructField(f"f{i}", f.dataType) for i, f in enumerate(schema.fields)])
    # As the only element of an array, the text must end where the object does.
    parsed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), T.ArrayType(schema), STRICT)
    # Naming the parsed array in a lambda keeps it from being parsed again for each use.
    alone = F.transform(F.array(parsed), lambda found: F.struct(F.when(F.size(found) == 1, found[0]).cast(positional).alias(name)))
    out = df.select("*", F.inline(alone))
    return out.withColumn(name + "_ok", F.col(name).isNotNull())


def field(name: str, schema: T.StructType, field_name: str) -> Column:
    """The parsed value of ``field_name``, null unless the text was a well-formed object."""
    index = [f.name for f in schema.fields].index(field_name)
    return F.when(F.col(name + "_ok"), F.col(name)[f"f{index}"])
