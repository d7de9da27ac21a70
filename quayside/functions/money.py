"""Display formatting of amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(x: Column | str, places: int = 2) -> Column:
    """``1234.5 -> '1,234.50'``: two decimals, thousands separators, ties to even on the
    binary value, and a kept minus sign when a negative value rounds to zero."""
    return F.format_number((F.col(x) if isinstance(x, str) else x).cast("double"), places)
