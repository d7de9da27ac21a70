"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks), keeping inner text."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def normalised(col: Column | str) -> Column:
    """Trimmed and lower-cased, so ``iOS``, ``ios`` and ``IOS `` compare equal. Null stays null."""
    return F.lower(strip_ws(col))


def is_yes(col: Column | str) -> Column:
    """True when a Yes/No flag says yes in any case and spacing; null and other text are false."""
    return F.coalesce(normalised(col) == F.lit("yes"), F.lit(False))


def decimal_text(col: Column) -> Column:
    """The text if it is a decimal number, else null: a cast alone also reads ``12d`` and ``NaN``."""
    return F.when(col.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), col)
