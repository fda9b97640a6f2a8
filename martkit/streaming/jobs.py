"""Streaming jobs over a folder of source tables: the ``flights`` table is read
as a stream of arriving files, carriers and airports as static lookups.

Each run keeps its output table and checkpoint below one run folder; calling a
``run_*`` function again with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.tables import sources
from martkit.runtime import new_run_dir
from martkit.streaming.flights import (
    flight_stream,
    run_daily_counts,
    run_dedup,
    run_origin_mart,
    run_reference_violations,
)

# The flights table, one file or a folder of part files, and any later drops beside
# it named flights_<suffix>.parquet.
FLIGHT_FILES = "flights*.parquet"


def _folders(spark: SparkSession, label: str, output_root: str | None) -> tuple[str, str]:
    root = output_root or new_run_dir(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_origin_mart(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The origin delay mart kept current as flight rows stream in."""
    src = sources(spark, source_dir)
    store, checkpoint = _folders(spark, "stream-origin-mart", output_root)
    return run_origin_mart(spark, flight_stream(spark, f"{src.root}/{FLIGHT_FILES}"), src.airlines(), src.airports(),
                           store, checkpoint)


def streaming_reference_violations(spark: SparkSession, source_dir: str,
                                   output_root: str | None = None) -> DataFrame:
    """Streamed rows per unknown carrier or airport code."""
    src = sources(spark, source_dir)
    store, checkpoint = _folders(spark, "stream-violations", output_root)
    return run_reference_violations(spark, flight_stream(spark, f"{src.root}/{FLIGHT_FILES}"), src.airlines(),
                                    src.airports(), store, checkpoint)


def streaming_flight_dedup(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Each distinct streamed flight row, appended once."""
    src = sources(spark, source_dir)
    store, checkpoint = _folders(spark, "stream-dedup", output_root)
    return run_dedup(spark, flight_stream(spark, f"{src.root}/{FLIGHT_FILES}"), store, checkpoint)


def streaming_daily_counts_watermark(spark: SparkSession, source_dir: str, lateness: str = "3 days",
                                     output_root: str | None = None) -> DataFrame:
    """Departures per origin airport and day, each day emitted once closed."""
    src = sources(spark, source_dir)
    store, checkpoint = _folders(spark, "stream-daily-counts", output_root)
    return run_daily_counts(spark, flight_stream(spark, f"{src.root}/{FLIGHT_FILES}"), store, checkpoint, lateness)
