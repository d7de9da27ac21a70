"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation and never leave the JVM."""

from quayside.functions.text import is_yes, normalised, strip_ws
from quayside.functions.time import hour_start, month_number, parse_event_time, parse_strict_timestamp
from quayside.functions.json import field, with_json_object
from quayside.functions.money import format_amount

__all__ = [
    "is_yes", "normalised", "strip_ws", "hour_start", "month_number", "parse_event_time",
    "parse_strict_timestamp", "with_json_object", "field", "format_amount",
]
