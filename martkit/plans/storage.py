"""Stored copies of the warehouse: snapshots, partitioned layouts, partition
rewrites and the gated daily publish."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from martkit.functions.dates import date_from_parts
from martkit.operators import quality as q
from martkit.operators.layout import file_ranges, write_skippable
from martkit.operators.transform import preview
from martkit.plans.checks import expected_rows, run_result_suite, run_source_suite
from martkit.plans.history import current_reports
from martkit.plans.measures import flight_date
from martkit.plans.tables import (
    AIRPORT_SCHEMA,
    DELAY_CAUSES,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FLIGHT_COLUMNS,
    MART_SCHEMA,
    sources,
)
from martkit.plans.warehouse import (
    DESTINATION_MART_NAME,
    DIMENSION_NAME,
    FACT_NAME,
    ORIGIN_MART_NAME,
    PublishLayout,
    build_fact,
    destination_mart,
    origin_mart,
    publish_dimension,
    publish_fact,
    publish_mart,
    read_published,
)
from martkit.runtime import new_run_dir
from martkit.sinks.files import overwrite_partitions, write_snapshot
from martkit.sinks.releases import new_version, release, released
from martkit.sources.files import read_snapshot

LOG = logging.getLogger(__name__)

REPORT_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("table_name", StringType()),
    StructField("check_name", StringType()), StructField("column_name", StringType()),
    StructField("success", BooleanType()), StructField("row_count", LongType()),
    StructField("unexpected_count", LongType()), StructField("sample", ArrayType(StringType())),
])


def snapshot_read_back(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                       output_root: str | None = None) -> DataFrame:
    """Write the fact as a dated CSV snapshot with default text settings and
    read every part file back as one table with the writer's types.

    Default CSV trims text and reads empty text as NULL. Reading a date with no
    snapshot raises :class:`martkit.sources.SnapshotMissing`.
    """
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    root = output_root or new_run_dir(spark, "fact-snapshot")
    write_snapshot(build_fact(src.flights(), src.airlines()), root, FACT_NAME, run_date, fmt="csv")
    return read_snapshot(spark, root, FACT_NAME, run_date, schema=FACT_SCHEMA, fmt="csv")


def mart_partition_round_trip(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                              output_root: str | None = None) -> DataFrame:
    """Write the origin delay mart partitioned by carrier name, then airport
    name, and read it back with the mart's schema (names stay text)."""
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    layout = PublishLayout.under(output_root or new_run_dir(spark, "mart-round-trip"))
    mart = origin_mart(build_fact(src.flights(), src.airlines()), src.airports())
    publish_mart(mart, layout, ORIGIN_MART_NAME, run_date)
    return read_published(spark, layout, ORIGIN_MART_NAME, run_date, MART_SCHEMA)


def dated_fact_partitions(spark: SparkSession, source_dir: str, rewrite_date: dt.date | str | None = None,
                          output_root: str | None = None) -> DataFrame:
    """Store the fact partitioned by flight date, then write one date's rows
    again, replacing only that date's partition. Returns rows per stored date.

    ``rewrite_date`` defaults to the earliest flight date.
    """
    src = sources(spark, source_dir)
    root = output_root or new_run_dir(spark, "dated-fact")
    overwrite_partitions(build_fact(src.flights(), src.airlines()), root, ["date"])
    stored = spark.read.schema(FACT_SCHEMA).parquet(root)
    if rewrite_date is None:
        rewrite_date = stored.agg(F.min("date")).first()[0]
    if rewrite_date is not None:
        day = F.lit(rewrite_date).cast("date")
        that_day = src.flights().where(date_from_parts("year", "month", "day") == day)
        overwrite_partitions(build_fact(that_day, src.airlines()).where(F.col("date") == day), root, ["date"])
        stored = spark.read.schema(FACT_SCHEMA).parquet(root)
    return stored.groupBy("date").agg(F.count(F.lit(1)).alias("fact_rows"))


def fact_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows ordered by all columns, ascending, NULLs first."""
    src = sources(spark, source_dir)
    return preview(build_fact(src.flights(), src.airlines()), n, FACT_COLUMNS)


def _report_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)


def publish_outputs(fact: DataFrame, airports: DataFrame, layout: PublishLayout, run_date: dt.date | str) -> None:
    """Write the six outputs: the fact and the airport dimension as CSV and Parquet, and
    both marts. The fact is built once; all else reads the stored copy."""
    publish_fact(fact, layout, run_date)
    publish_dimension(airports, layout, run_date)
    publish_marts(airports, layout, run_date)


def publish_marts(airports: DataFrame, layout: PublishLayout, run_date: dt.date | str) -> None:
    """Both marts of the fact stored in ``layout``."""
    fact = read_published(airports.sparkSession, layout, FACT_NAME, run_date, FACT_SCHEMA)
    publish_mart(origin_mart(fact, airports), layout, ORIGIN_MART_NAME, run_date)
    publish_mart(destination_mart(fact, airports), layout, DESTINATION_MART_NAME, run_date)


def published_layout(spark: SparkSession, output_root: str, run_date: dt.date | str) -> PublishLayout:
    """Where the date's current outputs are. Ask once, and read all of them there."""
    return PublishLayout.under(released(spark, output_root, run_date))


def validated_publish(spark: SparkSession, flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                      output_root: str, run_date: dt.date | str, expected_fact_rows: int | None = None,
                      expected_dimension_rows: int | None = None, raise_on_failure: bool = True) -> DataFrame:
    """The daily run: check sources, build, check what was built, publish.

    1. Source checks (positions 1-7). Any failure stops the run before anything is
       written. So does a carrier or airport code that is listed twice, because each
       copy would multiply its flights; it is logged.
    2. Fact and dimension are written to a version folder that nobody reads yet. Their
       CSV snapshots are read back from storage and checked (positions 8-14).
    3. Only when every check passed are the marts added and the six outputs, all stamped
       with ``run_date``, released in one step. A rerun for the same date releases a new
       version; a run that stops or fails leaves the earlier one as it was.

    Returns the report. With ``raise_on_failure`` a failed check or a repeated code raises
    :class:`martkit.operators.quality.CheckFailed` after every check ran.
    """
    report = run_source_suite(flights, airlines, airports).collect()
    repeated = q.failures(q.run_checks({"airlines": airlines, "airports": airports},
                                       [q.unique("airlines", "iata_code"), q.unique("airports", "iata_code")]))
    for r in repeated:
        LOG.error("%s lists codes more than once, nothing is published: %s", r["table_name"], ", ".join(r["sample"]))
    if not repeated and all(r["success"] for r in report):
        version = new_version(output_root, run_date)
        layout = PublishLayout.under(version)
        publish_fact(build_fact(flights, airlines), layout, run_date)
        publish_dimension(airports, layout, run_date)
        if expected_fact_rows is None:
            expected_fact_rows = expected_rows(flights, airlines)
        if expected_dimension_rows is None:
            expected_dimension_rows = airports.count()
        results = run_result_suite(spark, layout.csv_root, run_date, expected_fact_rows,
                                   expected_dimension_rows, first_position=8).collect()
        report += results
        if all(r["success"] for r in results):
            publish_marts(airports, layout, run_date)
            release(spark, output_root, run_date, version)
    failed = [*(r.asDict() for r in report if not r["success"]), *repeated]
    if failed and raise_on_failure:
        raise q.CheckFailed(failed)
    return _report_frame(spark, report)


def validated_daily_publish(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                            expected_fact_rows: int | None = None, expected_dimension_rows: int | None = None,
                            output_root: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """The daily entry point over a folder of source tables; returns the check
    report (rows 1-7, plus 8-14 when the source checks pass)."""
    src = sources(spark, source_dir).daily()
    return validated_publish(spark, src.flights().select(*FLIGHT_COLUMNS), src.airlines(), src.airports(),
                             output_root or new_run_dir(spark, "daily-publish"), run_date or dt.date.today(),
                             expected_fact_rows, expected_dimension_rows, raise_on_failure)


def read_dimension(spark: SparkSession, output_root: str, run_date: dt.date | str) -> DataFrame:
    """The published airport dimension of one date, from its Parquet copy."""
    return read_published(spark, published_layout(spark, output_root, run_date), DIMENSION_NAME, run_date, AIRPORT_SCHEMA)


def output_totals(spark: SparkSession, layout: PublishLayout, run_date: dt.date | str) -> DataFrame:
    """(output, format, rows, minutes) of the six outputs as a reader finds them; minutes
    add up all delay causes and are NULL for the dimension."""
    def total(output: str, fmt: str, name: str, schema: StructType, minutes: list[str]) -> DataFrame:
        table = read_published(spark, layout, name, run_date, schema, fmt)
        per_row = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in minutes], F.lit(0).cast("bigint"))
        added = F.coalesce(F.sum(per_row), F.lit(0)) if minutes else F.lit(None).cast("bigint")
        return table.agg(F.count(F.lit(1)).alias("rows"), added.alias("minutes")).select(
            F.lit(output).alias("output"), F.lit(fmt).alias("format"), "rows", "minutes")

    totals = ["total_" + c for c in DELAY_CAUSES]
    return reduce(DataFrame.unionByName, [
        *[total("flight_fact", fmt, FACT_NAME, FACT_SCHEMA, DELAY_CAUSES) for fmt in ("csv", "parquet")],
        *[total("airport_dimension", fmt, DIMENSION_NAME, AIRPORT_SCHEMA, []) for fmt in ("csv", "parquet")],
        total("origin_delay_mart", "parquet", ORIGIN_MART_NAME, MART_SCHEMA, totals),
        total("destination_delay_mart", "parquet", DESTINATION_MART_NAME, MART_SCHEMA, totals)])


def publish_as_known(spark: SparkSession, reports: DataFrame, airlines: DataFrame, airports: DataFrame,
                     output_root: str, run_date: dt.date | str, known_on: dt.date | str) -> PublishLayout:
    """Publish the outputs of ``run_date``, which hold the flights of earlier days, from
    the reports loaded up to ``known_on``. Publishing the date again with a later day
    brings in the corrections loaded since."""
    known = current_reports(reports.where(F.col("load_date") <= F.lit(known_on).cast("date")))
    flights = known.where(flight_date() < F.lit(run_date).cast("date")).select(*FLIGHT_COLUMNS)
    version = new_version(output_root, run_date)
    publish_outputs(build_fact(flights, airlines), airports, PublishLayout.under(version), run_date)
    release(spark, output_root, run_date, version)
    return published_layout(spark, output_root, run_date)


def republish_with_corrections(spark: SparkSession, source_dir: str, run_date: dt.date | str = "2024-07-01",
                               corrected_on: dt.date | str = "2024-08-15", output_root: str | None = None) -> DataFrame:
    """Publish a date's outputs as they were known that day, then with the corrections
    loaded up to ``corrected_on``, and compare what readers find before and after."""
    src = sources(spark, source_dir).daily()
    root = output_root or new_run_dir(spark, "republish")
    found = [output_totals(spark, publish_as_known(spark, src.flights(), src.airlines(), src.airports(), root, run_date, day), run_date)
             for day in (run_date, corrected_on)]
    old, new = (t.select("output", "format", F.col("rows").alias(f"{when}_rows"), F.col("minutes").alias(f"{when}_minutes"))
                for t, when in zip(found, ("old", "new")))
    return old.join(new, ["output", "format"]).select("output", "format", "old_rows", "new_rows", "old_minutes", "new_minutes")


def skippable_fact_layout(spark: SparkSession, source_dir: str, files: int = 64, output_root: str | None = None) -> DataFrame:
    """Store the fact so that a filter by date, carrier or origin airport can skip most of
    its files, and list the range of each file."""
    src = sources(spark, source_dir)
    columns = ["date", "airline", "origin_airport"]
    path = f"{output_root or new_run_dir(spark, 'skippable-fact')}/{FACT_NAME}"
    write_skippable(build_fact(src.flights(), src.airlines()), path, columns, files)
    return file_ranges(spark.read.parquet(path), columns)
