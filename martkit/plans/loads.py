"""Landing and typing of text drops (CSV files with a header).

Landed tables keep every value as text under the file's upper-case header.
Typing maps them to the declared lower-case names and types; constraint checks
run on the text first, because typing turns unreadable values into NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import parse_integer_text
from martkit.operators.transform import stack
from martkit.plans.checks import airport_constraint_check
from martkit.plans.tables import AIRPORT_SPEC, FLIGHT_COLUMNS, FLIGHT_SCHEMA, FLIGHT_TEXT_COLUMNS, sources
from martkit.runtime import new_run_dir
from martkit.schema import conform, upper_case_names
from martkit.sinks.files import write_snapshot
from martkit.sources.files import read_csv_text, read_snapshot

# Snapshot names of the landed drops; each is suffixed with _YYYYMMDD.
LANDING_NAMES = {"landed_airlines": "Airlines", "landed_airports": "Airports", "landed_flights": "Flights"}

# Text that marks a missing value in landed flight fields.
MISSING_TEXT = "NA"


def land_csv(spark: SparkSession, csv_path: str, root: str, name: str, run_date: dt.date | str, **options) -> str:
    """Copy a CSV drop (one file or a folder of files, each with a header) to a dated
    Parquet snapshot, all text. ``options`` are the CSV options of its writer."""
    return write_snapshot(read_csv_text(spark, csv_path, **options), root, name, run_date)


def column_figures(text: DataFrame, name: str) -> DataFrame:
    """Rows, filled values and distinct values of each column, empty text counted as NULL."""
    places = text.sparkSession.createDataFrame(
        [(name, c, i) for i, c in enumerate(text.columns, start=1)], "table_name string, column_name string, position int")
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.nullif(F.col(c), F.lit("")).alias("v"))
                                 for i, c in enumerate(text.columns, start=1)]))
    counted = text.select(values.alias("e")).groupBy("e.position", "e.v").agg(F.count("*").alias("n"))
    figures = counted.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).alias("filled_count"),
        F.count("v").alias("distinct_count"))
    return places.join(figures, "position", "left").fillna(0).select(
        "table_name", "column_name", "position", "row_count", "filled_count", "distinct_count")


def land_drops(spark: SparkSession, drops: dict[str, str], root: str, run_date: dt.date | str | None = None,
               **options) -> DataFrame:
    """Land the CSV drops (table name to path) as dated snapshots below ``root``, and
    describe every column of the snapshots as read back."""
    run_date = run_date or dt.date.today()
    landed = []
    for table, path in drops.items():
        snapshot = land_csv(spark, path, root, LANDING_NAMES[table], run_date, **options)
        landed.append(column_figures(spark.read.parquet(snapshot), table))
    return stack(landed)


def land_table(text: DataFrame, root: str, name: str, run_date: dt.date | str) -> DataFrame:
    """Write a text table as a dated Parquet snapshot and read it back."""
    write_snapshot(text, root, name, run_date)
    return read_snapshot(text.sparkSession, root, name, run_date, schema=text.schema, fmt="parquet")


def raw_csv_landing(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                    output_root: str | None = None) -> DataFrame:
    """Land the three text drops as dated snapshots and report, per table, the
    rows and columns read back."""
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    root = output_root or new_run_dir(spark, "raw-landing")
    counts = []
    for table, name in LANDING_NAMES.items():
        back = land_table(src.table(table), root, name, run_date)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count", F.lit(len(back.columns)).cast("int").alias("column_count")))
    return stack(counts)


def typed_airport_load(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Type the landed airport rows to the declared names and types, after
    recording the declared-constraint report next to the load."""
    landed = sources(spark, source_dir).landed_airports()
    root = output_root or new_run_dir(spark, "airport-load")
    airport_constraint_check(spark, source_dir).write.mode("overwrite").parquet(f"{root}/constraint_report")
    return conform(landed, AIRPORT_SPEC, upper_case_names([c.name for c in AIRPORT_SPEC.columns]))


def flight_field_checks(landed: DataFrame) -> DataFrame:
    """Landed flight rows with the typed columns and ``failing``: names of
    integer fields whose text is neither missing (NULL or 'NA') nor an integer."""
    typed, failing = {}, []
    for f in FLIGHT_SCHEMA.fields:
        raw = F.col(f.name.upper())
        if f.name in FLIGHT_TEXT_COLUMNS:
            typed[f.name] = raw
            continue
        missing = raw.isNull() | (raw == MISSING_TEXT)
        value = parse_integer_text(raw, "int")
        typed[f.name] = F.when(~missing, value)
        failing.append(F.when(~missing & value.isNull(), F.lit(f.name)))
    bad = F.filter(F.array(*failing), lambda x: x.isNotNull())
    return landed.select(*[F.col(c) for c in landed.columns],
                         F.struct(*[v.alias(k) for k, v in typed.items()]).alias("typed"),
                         bad.alias("failing"))


def type_flights(landed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write unreadable rows, unchanged as text with their failing column
    names, to ``quarantine_path`` and return the readable rows typed."""
    checked = flight_field_checks(landed)
    (checked.where(F.size("failing") > 0).drop("typed")
     .write.mode("overwrite").parquet(quarantine_path))
    return checked.where(F.size("failing") == 0).select("typed.*")


def typed_flight_load(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Type the landed flight rows to the flights schema; rows with unreadable
    values go whole to a quarantine table."""
    root = output_root or new_run_dir(spark, "flight-load")
    return type_flights(sources(spark, source_dir).landed_flights(), f"{root}/quarantine")


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the landed flight file's column names with the expected flight
    columns (case and surrounding blanks ignored). Only the header is read."""
    landed = sources(spark, source_dir).landed_flights().columns
    present = {c.strip().lower() for c in landed}
    expected = set(FLIGHT_COLUMNS)
    rows = [(c, c in expected, c in present) for c in sorted(expected | present)]
    return spark.createDataFrame(rows, "column_name string, expected boolean, present boolean")


def combined_flight_extracts(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Database-extracted flights and typed file-landed flights stacked by
    column name, tagged with their source; repeats kept."""
    src = sources(spark, source_dir)
    root = output_root or new_run_dir(spark, "combined-extracts")
    files = type_flights(src.landed_flights(), f"{root}/quarantine")
    db = src.flights().select(*FLIGHT_COLUMNS).withColumn("source", F.lit("database"))
    return stack([db, files.withColumn("source", F.lit("file"))]).select(*FLIGHT_COLUMNS, "source")
