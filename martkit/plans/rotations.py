"""Aircraft rotations: the legs one aircraft (tail number) flies on one day.

A rotation holds the non-cancelled legs of one tail number on one real
calendar date, ordered by scheduled departure, origin, destination and flight
number, then by the remaining columns so only identical rows tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.clock import clock_minutes
from martkit.operators.sequences import longest_runs, number_rows, total_order, with_previous
from martkit.plans.measures import flight_date
from martkit.plans.tables import sources

ROTATION_KEY = ["tail_number", "flight_date"]
# The same in all legs of a rotation, so they can't order its legs.
ROTATION_CONSTANTS = [*ROTATION_KEY, "year", "month", "day", "cancelled"]
ROTATION_LEAD = ["scheduled_departure", "origin_airport", "destination_airport", "flight_number"]


def rotation_legs(flights: DataFrame) -> tuple[DataFrame, list]:
    """Legs eligible for rotations, with ``flight_date``, and their order."""
    legs = (flights.where(F.col("tail_number").isNotNull() & (F.col("cancelled") == 0))
            .withColumn("flight_date", flight_date()).where(F.col("flight_date").isNotNull()))
    order = total_order(legs, ROTATION_LEAD, exclude=ROTATION_CONSTANTS)
    return legs, order


def linked_legs(flights: DataFrame) -> DataFrame:
    """Every rotation leg numbered and linked to the previous leg."""
    legs, order = rotation_legs(flights)
    legs = number_rows(legs, ROTATION_KEY, order, "leg_number")
    return with_previous(legs, ROTATION_KEY, order, ["arrival_delay", "arrival_time"])


def tail_rotation_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs numbered within each rotation, with the previous leg's arrival delay
    and the scheduled ground time after the previous leg's actual arrival."""
    legs = linked_legs(sources(spark, source_dir).flights())
    ground = clock_minutes("scheduled_departure") - clock_minutes("previous_arrival_time")
    return legs.select("tail_number", "flight_date", F.col("leg_number").cast("int"), "airline",
                       "flight_number", "origin_airport", "destination_airport", "scheduled_departure",
                       "previous_arrival_delay", ground.cast("int").alias("ground_minutes"))


def delay_propagation_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier code: legs following a late-arriving leg (15+ minutes) of the
    same rotation, and how many of those depart late themselves."""
    legs = linked_legs(sources(spark, source_dir).flights())
    after_late = legs.where(F.col("previous_arrival_delay") >= 15)
    out = after_late.groupBy("airline").agg(
        F.count(F.lit(1)).alias("legs_after_late"),
        F.count_if(F.col("departure_delay") >= 15).alias("late_departures"),
        F.count_if(F.col("late_aircraft_delay") > 0).alias("late_aircraft_coded"))
    return out.withColumn("propagation_rate", F.col("late_departures") / F.col("legs_after_late"))


def late_chain_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rotation: legs, late legs (arrival 15+ minutes late) and the longest
    run of consecutive late legs."""
    legs, order = rotation_legs(sources(spark, source_dir).flights())
    late = F.coalesce(F.col("arrival_delay") >= 15, F.lit(False))
    runs = longest_runs(legs, ROTATION_KEY, order, late)
    return runs.select("tail_number", "flight_date", F.col("rows").alias("legs"),
                       F.col("flagged").alias("late_legs"), F.col("longest_run").alias("longest_late_chain"))
