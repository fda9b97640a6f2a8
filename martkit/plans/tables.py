"""Flight warehouse tables: column lists, declared types and the table loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from martkit.sources.tables import TableSource

# The flights columns, in table order.
FLIGHT_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number",
    "origin_airport", "destination_airport", "scheduled_departure", "departure_time",
    "departure_delay", "taxi_out", "wheels_off", "scheduled_time", "elapsed_time", "air_time",
    "distance", "wheels_on", "taxi_in", "scheduled_arrival", "arrival_time", "arrival_delay",
    "diverted", "cancelled", "cancellation_reason", "air_system_delay", "security_delay",
    "airline_delay", "late_aircraft_delay", "weather_delay",
]
FLIGHT_TEXT_COLUMNS = ["airline", "tail_number", "origin_airport", "destination_airport", "cancellation_reason"]
FLIGHT_SCHEMA = StructType([
    StructField(c, StringType() if c in FLIGHT_TEXT_COLUMNS else IntegerType()) for c in FLIGHT_COLUMNS
])

# The five delay causes, each in minutes.
DELAY_CAUSES = ["air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay"]

# The fact table's columns, in published order (airline holds the carrier name).
FACT_COLUMNS = [
    "flight_number", "tail_number", "date", "day_of_week", "airline", "origin_airport",
    "destination_airport", "distance", "scheduled_departure", "departure_time", "wheels_off",
    "scheduled_time", "air_time", "wheels_on", "scheduled_arrival", "arrival_time", "diverted",
    "cancelled", "cancellation_reason", "air_system_delay", "security_delay", "airline_delay",
    "late_aircraft_delay", "weather_delay",
]
FACT_SCHEMA = StructType([
    StructField(c, DateType() if c == "date" else
                StringType() if c in ("tail_number", "airline", "origin_airport", "destination_airport",
                                      "cancellation_reason") else IntegerType())
    for c in FACT_COLUMNS
])

AIRLINE_SCHEMA = StructType([StructField("iata_code", StringType()), StructField("airline", StringType())])
AIRPORT_SCHEMA = StructType([
    StructField("iata_code", StringType()), StructField("airport", StringType()),
    StructField("city", StringType()), StructField("state", StringType()),
    StructField("country", StringType()), StructField("latitude", DecimalType(8, 5)),
    StructField("longitude", DecimalType(10, 5)),
])

MART_SCHEMA = StructType(
    [StructField("airline", StringType()), StructField("airport", StringType())]
    + [StructField("total_" + c, LongType()) for c in DELAY_CAUSES]
)


class FlightSources(TableSource):
    """The warehouse's source tables in one folder of parquet files."""

    def flights(self) -> DataFrame:
        return self.table("flights")

    def airlines(self) -> DataFrame:
        return self.table("airlines")

    def airports(self) -> DataFrame:
        return self.table("airports")

    def daily(self) -> DailySources:
        """The tables of the source that delivers its flights in daily loads."""
        return DailySources(self.spark, self.root)

    def landed_flights(self) -> DataFrame:
        return self.table("landed_flights")

    def landed_airlines(self) -> DataFrame:
        return self.table("landed_airlines")

    def landed_airports(self) -> DataFrame:
        return self.table("landed_airports")


class DailySources(TableSource):
    """The same three tables as a source delivers them in daily loads. Its flights hold one
    row for each report of a flight, with report_id, flight_id and load_date."""

    def flights(self) -> DataFrame:
        return self.table("daily_flights")

    def airlines(self) -> DataFrame:
        return self.table("daily_airlines")

    def airports(self) -> DataFrame:
        return self.table("daily_airports")


def sources(spark: SparkSession, source_dir: str) -> FlightSources:
    return FlightSources(spark, source_dir)


def _specs():
    from martkit.schema import ColumnSpec, TableSpec

    # Declared constraints of the source database's carrier and airport tables.
    airline = TableSpec("airlines", (
        ColumnSpec("iata_code", StringType(), max_length=2, nullable=False),
        ColumnSpec("airline", StringType(), max_length=50, nullable=False),
    ), key="iata_code")
    airport = TableSpec("airports", (
        ColumnSpec("iata_code", StringType(), max_length=3, nullable=False),
        ColumnSpec("airport", StringType(), max_length=100, nullable=False),
        ColumnSpec("city", StringType(), max_length=30, nullable=False),
        ColumnSpec("state", StringType(), max_length=2, nullable=False),
        ColumnSpec("country", StringType(), max_length=3, nullable=False),
        ColumnSpec("latitude", DecimalType(8, 5)),
        ColumnSpec("longitude", DecimalType(10, 5)),
    ), key="iata_code")
    flight = TableSpec("flights", tuple(
        ColumnSpec(f.name, f.dataType) for f in FLIGHT_SCHEMA.fields
    ))
    return airline, airport, flight


AIRLINE_SPEC, AIRPORT_SPEC, FLIGHT_SPEC = _specs()
