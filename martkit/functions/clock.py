"""Arithmetic on hhmm clock-time integers (0 to 2400, 2400 meaning midnight)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_minutes(t: Column | str) -> Column:
    """Minutes since midnight of an hhmm integer: 60 * floor(t / 100) + t mod 100.

    2400 gives 1440, which is congruent to 0 modulo a day.
    """
    c = F.col(t) if isinstance(t, str) else t
    return (F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))).cast("int")


def clock_hour(t: Column | str) -> Column:
    """Hour of day of an hhmm integer; 2400 is hour 0."""
    c = F.col(t) if isinstance(t, str) else t
    return F.pmod(F.floor(c / 100), F.lit(24)).cast("int")
