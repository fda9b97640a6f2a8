"""Connections between flights: those the schedule offers, and those that delays break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.clock import clock_minutes
from martkit.operators.intervals import pairs_within
from martkit.plans.history import current_reports
from martkit.plans.measures import flight_date, is_completed, ratio
from martkit.plans.tables import sources

DAY = 24 * 60
MIN_CONNECTION, MAX_CONNECTION = 45, 180


def timed_flights(flights: DataFrame) -> DataFrame:
    """Flown flights with their scheduled and actual times in minutes since 1970, local
    to each airport. An arrival not later than the departure by the clock is a day later."""
    day = F.unix_date(flight_date()).cast("long") * DAY
    leaves, lands = (F.pmod(clock_minutes(c), F.lit(DAY)) for c in ("scheduled_departure", "scheduled_arrival"))
    landing = day + lands + F.when(lands <= leaves, DAY).otherwise(0)
    return flights.where(is_completed() & F.col("departure_delay").isNotNull()).select(
        "origin_airport", "destination_airport", (day + leaves).alias("leaves"), landing.alias("lands"),
        (day + leaves + F.col("departure_delay")).alias("left_at"), (landing + F.col("arrival_delay")).alias("landed_at"),
    ).where("leaves is not null and lands is not null")


def count_connections(flights: DataFrame, least: int = MIN_CONNECTION, most: int = MAX_CONNECTION) -> DataFrame:
    """(airport, connections, missed, missed_share) for airports with connections.

    A connection is a flight and one that leaves from where it lands, ``least`` to
    ``most`` minutes after it by the schedule, to anywhere but the first one's origin. It
    is missed if fewer than ``least`` minutes were left in fact. Flights that agree in
    route and times are counted once and carry their number.
    """
    timed = timed_flights(flights)
    arrivals = timed.groupBy(F.col("destination_airport").alias("airport"), F.col("origin_airport").alias("came_from"),
                             "lands", "landed_at").agg(F.count("*").alias("arriving"))
    departures = timed.groupBy(F.col("origin_airport").alias("airport"), F.col("destination_airport").alias("goes_to"),
                               "leaves", "left_at").agg(F.count("*").alias("leaving"))
    pairs = pairs_within(arrivals, departures, ["airport"], "lands", "leaves", least, most).where("goes_to != came_from")
    n = F.col("arriving") * F.col("leaving")
    missed = F.when(F.col("left_at") - F.col("landed_at") < least, n).otherwise(0)
    counted = pairs.groupBy("airport").agg(F.sum(n).alias("connections"), F.sum(missed).alias("missed"))
    return counted.withColumn("missed_share", ratio(F.col("missed"), F.col("connections")))


def missed_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offered and missed connections at every airport, by the last report of each flight."""
    return count_connections(current_reports(sources(spark, source_dir).daily().flights()))
