"""Row-level flight measures shared by the analytical jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.dates import calendar_date


def flight_date() -> Column:
    """The real calendar date of year, month and day; NULL when a part is
    missing or the parts form no date."""
    return calendar_date("year", "month", "day")


def is_completed() -> Column:
    """Neither cancelled nor diverted, with a known arrival delay."""
    return F.coalesce((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arrival_delay").isNotNull(),
                      F.lit(False))


def is_not_cancelled() -> Column:
    return F.coalesce(F.col("cancelled") == 0, F.lit(False))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)
