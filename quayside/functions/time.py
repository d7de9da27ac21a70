"""Time parsing expressions. The jobs run with the session zone set to UTC, so every
parsed wall-clock time is a UTC instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, full and three-letter, with their month numbers.
MONTH_NAMES = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

DATE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with a valid calendar date and clock time, else null."""
    return F.try_to_timestamp(_col(text), F.lit(DATE_TIME_PATTERN))


def parse_event_time(text: Column | str) -> Column:
    """Like :func:`parse_strict_timestamp`, also accepting the letter T between date and time."""
    spaced = F.regexp_replace(_col(text), r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    return parse_strict_timestamp(spaced)


def month_number(name: Column | str) -> Column:
    """Month number of an English month name, full or three-letter, ignoring case; else null."""
    lookup = F.create_map(*[x for k, v in MONTH_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return lookup[F.lower(_col(name))]


def hour_start(year: Column | str, month_name: Column | str, day: Column | str, hour: Column | str) -> Column:
    """The UTC timestamp at the start of an hour given as parts; null if a part is null or invalid."""
    return F.try_make_timestamp(
        _col(year), month_number(month_name), _col(day), _col(hour), F.lit(0), F.lit(0), F.lit("UTC")
    )
