"""Build the flight-delay star schema: cleaned flights, the fact, the airport
dimension and the two delay marts, and publish them as dated snapshots.

Plan shape (per output):

* fact: scan flights -> fills and date (one projection) -> broadcast hash join to
  the carrier list. Carriers without flights come from an anti join of the
  carrier list against the distinct carrier codes of the flights. The flights
  are never shuffled.
* marts: fact -> broadcast hash join to the airport list -> partial aggregation
  -> a shuffle of at most one row per (carrier, airport) and task -> final sum.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import date_from_parts
from martkit.operators.star import denormalize, lookup, totals
from martkit.operators.transform import fill_nulls, project_columns, rename_columns
from martkit.plans.tables import (
    AIRPORT_SCHEMA,
    DELAY_CAUSES,
    FACT_COLUMNS,
    FACT_SCHEMA,
    sources,
)
from martkit.runtime import ensure_checkpoint_dir, new_run_dir
from martkit.sinks.files import write_snapshot
from martkit.sources.files import read_snapshot

# Defaults written into missing values when cleaning flights.
TEXT_DEFAULTS = {"cancellation_reason": "No Cancellation", "tail_number": "UNKNOWN"}
CAUSE_DEFAULTS = {c: 0 for c in DELAY_CAUSES}

# Snapshot names of the published outputs; each is suffixed with _YYYYMMDD.
FACT_NAME = "FlightsAirlinesFact"
DIMENSION_NAME = "AirportsDim"
ORIGIN_MART_NAME = "Data Mart/OriginAirport"
DESTINATION_MART_NAME = "Data Mart/DestinationAirport"


@dataclass(frozen=True)
class PublishLayout:
    """Where snapshots go: text (CSV) copies and columnar (Parquet) copies."""

    csv_root: str
    parquet_root: str

    @classmethod
    def under(cls, root: str) -> PublishLayout:
        root = root.rstrip("/")
        return cls(f"{root}/csv", f"{root}/parquet")


def clean(flights: DataFrame) -> DataFrame:
    """Rename the carrier code to ``id_airline``, fill missing text and cause
    delays, and add ``date`` from the date parts. One row per input row."""
    df = rename_columns(flights, {"airline": "id_airline"})
    df = fill_nulls(df, {**TEXT_DEFAULTS, **CAUSE_DEFAULTS})
    return df.withColumn("date", date_from_parts("year", "month", "day"))


def build_fact(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The denormalised fact: cleaned flights with the carrier's name.

    Defaults are applied before the full join, so a carrier without flights
    gives one row holding only its name, and a flight whose code matches no
    carrier keeps a NULL name.
    """
    joined = denormalize(clean(flights), airlines, "id_airline", "iata_code")
    return project_columns(joined, FACT_COLUMNS)


def delay_mart(fact: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    """Total the five delay causes per carrier name and airport name, with the
    airport taken from the fact's ``role`` column (origin or destination).

    Groups are by name: equal names from different codes merge, and every
    unmatched code falls into the NULL-name group.
    """
    paired = lookup(fact, airports, role, "iata_code", columns=["airport"])
    return totals(paired, ["airline", "airport"], DELAY_CAUSES)


def fact_totals(flights: DataFrame, airlines: DataFrame, roles: list[str]) -> DataFrame:
    """The fact's delay causes totalled per carrier code and the airport columns in
    ``roles``, with the carrier's name. Its marts equal those of the whole fact.

    The flights are scanned once: the totals are stored before carriers without
    flights are added to them.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    per_code = clean(flights).groupBy("id_airline", *roles).agg(*[F.sum(c).cast("bigint").alias(c) for c in DELAY_CAUSES])
    return denormalize(per_code.checkpoint(), airlines, "id_airline", "iata_code")


def origin_mart(fact: DataFrame, airports: DataFrame) -> DataFrame:
    return delay_mart(fact, airports, "origin_airport")


def destination_mart(fact: DataFrame, airports: DataFrame) -> DataFrame:
    return delay_mart(fact, airports, "destination_airport")


def publish_fact(fact: DataFrame, layout: PublishLayout, run_date: dt.date | str) -> None:
    """Parquet partitioned by carrier name, and from that copy a CSV snapshot with
    header, so the fact is built once."""
    write_snapshot(fact, layout.parquet_root, FACT_NAME, run_date, partition_by=["airline"])
    stored = read_published(fact.sparkSession, layout, FACT_NAME, run_date, FACT_SCHEMA)
    write_snapshot(stored, layout.csv_root, FACT_NAME, run_date, fmt="csv")


def publish_dimension(airports: DataFrame, layout: PublishLayout, run_date: dt.date | str) -> None:
    """CSV snapshot with header, and Parquet partitioned by airport code."""
    write_snapshot(airports, layout.csv_root, DIMENSION_NAME, run_date, fmt="csv")
    write_snapshot(airports, layout.parquet_root, DIMENSION_NAME, run_date, partition_by=["iata_code"],
                   cluster="hash")


def publish_mart(mart: DataFrame, layout: PublishLayout, name: str, run_date: dt.date | str) -> None:
    """Parquet partitioned by carrier name, then airport name."""
    write_snapshot(mart, layout.parquet_root, name, run_date, partition_by=["airline", "airport"],
                   cluster="hash")


def read_published(spark: SparkSession, layout: PublishLayout, name: str, run_date: dt.date | str,
                   schema, fmt: str = "parquet") -> DataFrame:
    root = layout.parquet_root if fmt == "parquet" else layout.csv_root
    return read_snapshot(spark, root, name, run_date, schema=schema, fmt=fmt)


# ---------------------------------------------------------------- jobs


def clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned flights: code renamed ``id_airline``, fills applied, ``date`` added."""
    return clean(sources(spark, source_dir).flights())


def flight_fact(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                output_root: str | None = None) -> DataFrame:
    """Build the fact, publish its dated CSV and Parquet snapshots, and return
    the fact as read back from the Parquet copy."""
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    layout = PublishLayout.under(output_root or new_run_dir(spark, "flight-fact"))
    publish_fact(build_fact(src.flights(), src.airlines()), layout, run_date)
    return read_published(spark, layout, FACT_NAME, run_date, FACT_SCHEMA)


def _mart_job(spark: SparkSession, source_dir: str, role: str, name: str,
              run_date: dt.date | str | None, output_root: str | None) -> DataFrame:
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    layout = PublishLayout.under(output_root or new_run_dir(spark, "delay-mart"))
    # The mart is small; stored once, it is both published and returned.
    mart = delay_mart(fact_totals(src.flights(), src.airlines(), [role]), src.airports(), role).checkpoint()
    publish_mart(mart, layout, name, run_date)
    return mart


def origin_delay_mart(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                      output_root: str | None = None) -> DataFrame:
    """Delay totals per carrier name and origin airport name, published as
    Parquet partitioned by both names."""
    return _mart_job(spark, source_dir, "origin_airport", ORIGIN_MART_NAME, run_date, output_root)


def destination_delay_mart(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                           output_root: str | None = None) -> DataFrame:
    """Delay totals per carrier name and destination airport name, published as
    Parquet partitioned by both names."""
    return _mart_job(spark, source_dir, "destination_airport", DESTINATION_MART_NAME, run_date, output_root)


def airport_dimension(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                      output_root: str | None = None) -> DataFrame:
    """Publish the airport list unchanged (CSV, and Parquet by code) and return
    it as read back from the Parquet copy, in the input's types and order."""
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    layout = PublishLayout.under(output_root or new_run_dir(spark, "airport-dimension"))
    publish_dimension(src.airports(), layout, run_date)
    return read_published(spark, layout, DIMENSION_NAME, run_date, AIRPORT_SCHEMA)


def origin_delay_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay totals per carrier code and origin airport code, with their names.

    The published marts group by name, so codes sharing a name (a merger, a
    renamed airport) merge into one row there. Keyed by code, this mart keeps
    them apart; it is aggregated per code pair before the name lookups, so the
    lookups touch one row per pair instead of one per flight.
    """
    src = sources(spark, source_dir)
    per_codes = clean(src.flights()).groupBy("id_airline", "origin_airport").agg(
        F.count(F.lit(1)).alias("flights"), *[F.sum(c).cast("bigint").alias("total_" + c) for c in DELAY_CAUSES])
    named = lookup(per_codes, src.airlines(), "id_airline", "iata_code", columns=["airline"])
    named = lookup(named, src.airports(), "origin_airport", "iata_code", columns=["airport"])
    return named.select(F.col("id_airline").alias("airline_code"), "airline", "origin_airport", "airport",
                        "flights", *["total_" + c for c in DELAY_CAUSES])
