"""Find out which airports the numeric ids in some flight rows stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.alignment import match_by_lengths
from martkit.operators.star import lookup
from martkit.plans.tables import sources
from martkit.runtime import new_run_dir

# With so many flights an id's routes are flown under their codes too.
WELL_KNOWN_ROWS = 30

ENDS = ("origin_airport", "destination_airport")


def is_numeric_id(code: Column) -> Column:
    return F.coalesce(code.rlike("^[0-9]+$"), F.lit(False))


def match_ids(flights: DataFrame, airports: DataFrame, well_known_rows: int = WELL_KNOWN_ROWS) -> DataFrame:
    """(numeric_id, iata_code, flight_rows) for every numeric id in the flights.

    A route is as long by ids as by codes, so the two networks of routes are laid over
    each other. An id keeps a NULL code unless two of its routes agree with one airport
    better than with any other; one route is enough for an id with many flights.
    """
    listed = airports.select(F.col("iata_code").alias("place")).where("place is not null").distinct()
    origin, destination = map(F.col, ENDS)
    routes = flights.select(*ENDS, F.col("distance").alias("length")).where("length is not null").distinct()
    unnamed = routes.where(is_numeric_id(origin) | is_numeric_id(destination)).select(
        origin.alias("node"), destination.alias("other"), "length")
    named = (routes.where(~is_numeric_id(origin) & ~is_numeric_id(destination))
             .select(origin.alias("place"), destination.alias("to"), "length")
             .join(listed, "place", "left_semi").join(listed.withColumnRenamed("place", "to"), "to", "left_semi"))
    ids = (flights.select(F.explode(F.array_distinct(F.array(*ENDS))).alias("numeric_id")).where(is_numeric_id(F.col("numeric_id")))
           .groupBy("numeric_id").agg(F.count("*").alias("flight_rows")))
    known = ids.where(F.col("flight_rows") >= well_known_rows).select(F.col("numeric_id").alias("node"))
    matched = match_by_lengths(unnamed, named, well_known=known)
    return ids.join(matched, F.col("numeric_id") == F.col("node"), "left").select(
        "numeric_id", F.col("place").alias("iata_code"), "flight_rows")


def with_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """``flights`` with matched ids replaced by their airport codes, row for row."""
    found = codes.where("iata_code is not null").select("numeric_id", "iata_code")
    columns = flights.columns
    for end in ENDS:
        flights = lookup(flights, found, end, "numeric_id", columns=["iata_code"], prefix="__").withColumn(
            end, F.coalesce("__iata_code", end)).drop("__iata_code")
    return flights.select(*columns)


def numeric_airport_codes(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Match the numeric ids, store the matches, and write the flights with airport codes
    in their place."""
    src = sources(spark, source_dir)
    root = output_root or new_run_dir(spark, "airport-ids")
    match_ids(src.flights(), src.airports()).write.parquet(f"{root}/airport_ids")
    codes = spark.read.parquet(f"{root}/airport_ids")
    with_codes(src.flights(), codes).write.parquet(f"{root}/flights")
    return codes
