"""Versions of flight records that sources report again with other figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.dedup import latest_per_key
from martkit.plans.tables import FLIGHT_COLUMNS, sources


def current_reports(reports: DataFrame) -> DataFrame:
    """The report that counts for each flight (flight_id): of the latest load the one with
    the highest report_id."""
    return latest_per_key(reports, ["flight_id"], [F.col("load_date"), F.col("report_id")])


def record_versions(reports: DataFrame) -> DataFrame:
    """Every version of each flight (flight_id) with the dates it was valid.

    ``reports`` holds report_id, flight_id, load_date and the flight's columns. Of the
    reports of one load the highest report_id counts. A report that repeats the
    figures before it changes nothing; any difference begins a version, valid from
    its load until the next one's.
    """
    record = F.struct(*FLIGHT_COLUMNS)
    loaded = reports.groupBy("flight_id", "load_date").agg(F.max_by(record, F.col("report_id")).alias("record"))
    by_load = Window.partitionBy("flight_id").orderBy("load_date")
    before = F.lag(F.struct("record")).over(by_load)
    versions = loaded.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.record").eqNullSafe(F.col("record")))
    return versions.select(
        "flight_id", F.row_number().over(by_load).cast("int").alias("version"), F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(by_load).alias("valid_to"), "record.*")


def flight_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record history of the flights delivered in daily loads."""
    return record_versions(sources(spark, source_dir).table("daily_flights"))
