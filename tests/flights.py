"""Made-up flights for tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.tables import AIRLINE_SCHEMA, AIRPORT_SCHEMA, FLIGHT_SCHEMA, FLIGHT_TEXT_COLUMNS


def made_up_flights(spark: SparkSession, count: int) -> DataFrame:
    """Flights of all months of 2023, a few of them on 30 February, with codes A0 to A4."""
    n = F.col("id")
    values = {"year": F.lit(2023), "month": n % 12 + 1, "day": F.floor(n / 12) % 30 + 1, "arrival_delay": n % 31,
              "diverted": F.lit(0), "cancelled": F.lit(0)}
    values |= {c: F.concat(F.lit("A"), F.floor(n / 7) % 5) for c in FLIGHT_TEXT_COLUMNS}
    return spark.range(count).select(*[values.get(f.name, n % 97).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA])


def write_tables(spark: SparkSession, folder: str, flights: DataFrame) -> str:
    """``flights`` as a table in ``folder``, with lists that know the codes A0 to A2."""
    spark.createDataFrame([(f"A{i}", f"Carrier {i}") for i in range(3)], AIRLINE_SCHEMA).write.parquet(f"{folder}/airlines.parquet")
    spark.createDataFrame([(f"A{i}", f"Airport {i}", "City", "ST", "USA", None, None) for i in range(3)],
                          AIRPORT_SCHEMA).write.parquet(f"{folder}/airports.parquet")
    flights.write.parquet(f"{folder}/flights.parquet")
    return folder
