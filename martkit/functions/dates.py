"""Dates assembled from integer year, month and day columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName,
                    strict: bool = False) -> Column:
    """Join the parts with '-' and read the text as a date.

    NULL parts are skipped, so ('2024', NULL, 7) reads '2024-7' and gives
    1 July 2024; a lone year gives 1 January. Text that is not a date, such as
    an impossible day, gives NULL instead of failing (``try_cast``), which keeps
    the behaviour independent of the session's ANSI setting.

    With ``strict=True`` any NULL part gives NULL.
    """
    if strict:
        return calendar_date(year, month, day)
    return F.concat_ws("-", _col(year), _col(month), _col(day)).try_cast("date")


def calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The real Gregorian date of the three parts, or NULL.

    NULL when any part is NULL, the month is outside 1-12 or the day is beyond
    the month's length (29 February only in leap years).
    """
    y, m, d = _col(year), _col(month), _col(day)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(),
                  F.concat_ws("-", y, m, d).try_cast("date"))
