"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from martkit.functions.clock import clock_hour, clock_minutes
from martkit.functions.dates import calendar_date, date_from_parts
from martkit.functions.geo import great_circle_miles
from martkit.functions.text import (
    is_plain_decimal,
    is_plain_integer,
    parse_decimal_text,
    parse_integer_text,
)

__all__ = [
    "calendar_date",
    "clock_hour",
    "clock_minutes",
    "date_from_parts",
    "great_circle_miles",
    "is_plain_decimal",
    "is_plain_integer",
    "parse_decimal_text",
    "parse_integer_text",
]
