"""Reading numbers from landed text without Python UDFs.

A field is read only when its whole text has the expected shape; anything else
gives NULL so that callers can tell unreadable text from a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer, optionally signed, optionally followed by '.' and zeros only ("12.0"),
# with blanks allowed around it.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"
# A plain decimal number with '.' as separator, blanks allowed around it.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def parse_integer_text(c: Column | str, type_name: str = "int") -> Column:
    """The integer written in ``c``, or NULL when the text is not an integer
    or does not fit ``type_name``."""
    col = _col(c)
    digits = F.regexp_extract(col, INTEGER_TEXT, 1)
    return F.when(col.rlike(INTEGER_TEXT), digits.try_cast(type_name))


def parse_decimal_text(c: Column | str, precision: int, scale: int) -> Column:
    """The decimal written in ``c``, rounded half up to ``scale`` digits, or NULL
    when the text is not a plain decimal number or the value does not fit
    ``decimal(precision, scale)``."""
    col = _col(c)
    wide = F.trim(col).try_cast("decimal(38,18)")
    return F.when(col.rlike(DECIMAL_TEXT), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))
