"""Quality gates of the flight warehouse.

* source suite: seven checks on carriers, airports and flights before a build;
* result suite: seven checks on the fact and dimension as read back from storage;
* declared constraints of the landed carrier and airport text;
* reference and consistency checks over the flights.

Each runs as a few aggregation passes; only report rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.functions.clock import clock_minutes
from martkit.operators import quality as q
from martkit.operators.star import maybe_broadcast
from martkit.operators.stored_checks import check_loads, running_report, store_results
from martkit.plans.measures import flight_date, is_completed
from martkit.plans.tables import (
    AIRLINE_SPEC,
    AIRPORT_SCHEMA,
    AIRPORT_SPEC,
    DELAY_CAUSES,
    FACT_SCHEMA,
    sources,
)
from martkit.plans.warehouse import (
    DIMENSION_NAME,
    FACT_NAME,
    PublishLayout,
    build_fact,
    destination_mart,
    fact_totals,
    origin_mart,
)
from martkit.runtime import new_run_dir
from martkit.schema import check_constraints, upper_case_names
from martkit.sinks.files import snapshot_path, write_snapshot
from martkit.sources.files import read_snapshot, read_table


# ------------------------------------------------------------ suites


def source_checks() -> list[q.Check]:
    """The seven source checks, in report order."""
    return [
        q.not_null("airlines", "iata_code"),
        q.unique("airlines", "airline"),
        q.not_null("airports", "iata_code"),
        q.unique("airports", "airport"),
        q.found_in("flights", "airline", "airlines", "iata_code"),
        q.found_in("flights", "origin_airport", "airports", "iata_code"),
        q.found_in("flights", "destination_airport", "airports", "iata_code"),
    ]


def run_source_suite(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    return q.run_checks({"flights": flights, "airlines": airlines, "airports": airports}, source_checks())


def result_checks(expected_fact_rows: int, expected_dimension_rows: int) -> list[q.Check]:
    """The seven result checks, in report order."""
    return [
        q.column_exists("fact", "flight_number"),
        q.not_null("fact", "flight_number"),
        q.row_count_equals("fact", expected_fact_rows),
        q.unique("dimension", "iata_code"),
        q.not_null("dimension", "iata_code"),
        q.in_set("dimension", "country", ["USA"]),
        q.row_count_equals("dimension", expected_dimension_rows),
    ]


def read_back_csv(spark: SparkSession, root: str, name: str, run_date, schema) -> DataFrame:
    """Read a dated CSV snapshot with the writer's types, column by column as the
    files' own header names them, so a dropped column is noticed and shifts no other."""
    header = read_table(spark, snapshot_path(root, name, run_date), "csv").columns
    types = {f.name: f.dataType for f in schema.fields}
    found = StructType([StructField(c, types.get(c, StringType())) for c in header])
    return read_snapshot(spark, root, name, run_date, schema=found, fmt="csv")


def expected_rows(flights: DataFrame, airlines: DataFrame) -> int:
    """Rows a fact should have: one for each flight, and one for each listed carrier
    whose code no flight has."""
    used = flights.select(F.col("airline").alias("used")).where("used is not null").distinct()
    return flights.count() + airlines.join(used, F.col("iata_code") == F.col("used"), "left_anti").count()


def run_result_suite(spark: SparkSession, csv_root: str, run_date, expected_fact_rows: int,
                     expected_dimension_rows: int, first_position: int = 1) -> DataFrame:
    """Checks on the fact and dimension CSV snapshots as read back from storage.
    A missing snapshot raises :class:`martkit.sources.SnapshotMissing`."""
    fact = read_back_csv(spark, csv_root, FACT_NAME, run_date, FACT_SCHEMA)
    dimension = read_back_csv(spark, csv_root, DIMENSION_NAME, run_date, AIRPORT_SCHEMA)
    return q.run_checks({"fact": fact, "dimension": dimension},
                        result_checks(expected_fact_rows, expected_dimension_rows), first_position)


def source_check_suite(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Report of the seven source checks; every check is reported. With
    ``raise_on_failure``, :class:`martkit.operators.quality.CheckFailed` is raised
    once after all of them when any failed."""
    src = sources(spark, source_dir)
    report = run_source_suite(src.flights(), src.airlines(), src.airports())
    return q.require(report) if raise_on_failure else report


def result_check_suite(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                       expected_fact_rows: int | None = None, expected_dimension_rows: int | None = None,
                       output_root: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Write the fact and dimension as dated CSV snapshots, read them back and
    run the seven result checks on the copies. With ``raise_on_failure``, failed
    checks raise once after all ran.

    Without explicit expectations, the fact should have a row for each flight and each
    carrier without flights, and the dimension one for each airport. So the check finds
    rows that were lost, and those that a repeated carrier code added.
    """
    src = sources(spark, source_dir)
    run_date = run_date or dt.date.today()
    layout = PublishLayout.under(output_root or new_run_dir(spark, "result-checks"))
    write_snapshot(build_fact(src.flights(), src.airlines()), layout.csv_root, FACT_NAME, run_date, fmt="csv")
    write_snapshot(src.airports(), layout.csv_root, DIMENSION_NAME, run_date, fmt="csv")
    if expected_fact_rows is None:
        expected_fact_rows = expected_rows(src.flights(), src.airlines())
    if expected_dimension_rows is None:
        expected_dimension_rows = src.airports().count()
    report = run_result_suite(spark, layout.csv_root, run_date, expected_fact_rows, expected_dimension_rows)
    return q.require(report) if raise_on_failure else report


def gate_loads(flights: DataFrame, airlines: DataFrame, airports: DataFrame, store: str) -> None:
    """Check the carrier and airport codes of new flights, by the day they flew, and store
    the results in ``store``. Flights without a real date form one load. Pass only the
    loads to check; one that was checked before replaces its earlier results."""
    codes = [(p, c) for p, c in enumerate(source_checks(), start=1) if c.kind == "found_in"]
    results = check_loads(flights.withColumn("load", flight_date()), "load", codes, {"airlines": airlines, "airports": airports})
    store_results(results, store)


def incremental_source_gate(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Check all days' flights in one pass, as the first run does, and report for each day
    what the code checks of the source suite find in all flights up to it."""
    src = sources(spark, source_dir)
    store = store or new_run_dir(spark, "source-gate")
    gate_loads(src.flights(), src.airlines(), src.airports(), store)
    return running_report(spark, store)


# ------------------------------------------------------------ declared constraints


def airline_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared carrier constraints on the text-landed carrier rows."""
    landed = sources(spark, source_dir).landed_airlines()
    names = upper_case_names([c.name for c in AIRLINE_SPEC.columns])
    return check_constraints(landed, AIRLINE_SPEC, names)


def airport_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared airport constraints on the text-landed airport rows."""
    landed = sources(spark, source_dir).landed_airports()
    names = upper_case_names([c.name for c in AIRPORT_SPEC.columns])
    return check_constraints(landed, AIRPORT_SPEC, names)


# ------------------------------------------------------------ references and consistency

REFERENCE_COLUMNS = ["airline", "origin_airport", "destination_airport"]


def unknown_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """(column_name, code, flight_rows) for non-NULL codes matching no carrier
    (airline) or airport (origin, destination); exact text.

    One scan: the three code columns are unpivoted, counted per (column, code)
    with map-side partial aggregation, then anti-joined with the known keys.
    """
    codes = flights.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in REFERENCE_COLUMNS
    ])).alias("r")).select("r.*").where(F.col("code").isNotNull())
    counted = codes.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("flight_rows"))
    known = (airlines.select(F.lit("airline").alias("k_column"), F.col("iata_code").alias("k_code"))
             .unionByName(airports.select(F.explode(F.array(F.lit("origin_airport"),
                                                            F.lit("destination_airport"))).alias("k_column"),
                                          F.col("iata_code").alias("k_code")))
             .where(F.col("k_code").isNotNull()).distinct())
    cond = (F.col("column_name") == F.col("k_column")) & (F.col("code") == F.col("k_code"))
    return counted.join(maybe_broadcast(known), cond, "left_anti")


def flight_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight codes referring to no known carrier or airport, with row counts."""
    src = sources(spark, source_dir)
    return unknown_codes(src.flights(), src.airlines(), src.airports())


def _issues(stats: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (issue, flight_rows) rows."""
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("flight_rows")) for n in names
    ])).alias("r")).select("r.*")


def cancellation_reason_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose cancellation flag and reason disagree, or whose reason is unknown."""
    f = sources(spark, source_dir).flights()
    reason, cancelled = F.col("cancellation_reason"), F.col("cancelled")
    stats = f.agg(
        F.count_if((cancelled == 1) & reason.isNull()).alias("cancelled_without_reason"),
        F.count_if(~F.coalesce(cancelled == 1, F.lit(False)) & reason.isNotNull()).alias("reason_without_cancellation"),
        F.count_if(reason.isNotNull() & ~reason.isin("A", "B", "C", "D")).alias("unknown_reason"),
    )
    return _issues(stats, ["cancelled_without_reason", "reason_without_cancellation", "unknown_reason"])


def delay_cause_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose five cause delays disagree with their arrival delay."""
    f = sources(spark, source_dir).flights()
    causes = [F.col(c) for c in DELAY_CAUSES]
    done, late = is_completed(), F.col("arrival_delay") >= 15
    any_null = F.greatest(*[c.isNull() for c in causes])
    any_set = F.greatest(*[c.isNotNull() for c in causes])
    total = causes[0] + causes[1] + causes[2] + causes[3] + causes[4]
    stats = f.agg(
        F.count_if(done & late & any_null).alias("causes_missing"),
        F.count_if(any_set & ~(done & F.coalesce(late, F.lit(False)))).alias("causes_unexpected"),
        F.count_if(done & ~any_null & (total != F.col("arrival_delay"))).alias("causes_mismatch"),
    )
    return _issues(stats, ["causes_missing", "causes_unexpected", "causes_mismatch"])


def clock_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier code: rows with all departure figures, and those whose delay
    disagrees with the clock times modulo one day."""
    f = sources(spark, source_dir).flights()
    sched, actual, delay = F.col("scheduled_departure"), F.col("departure_time"), F.col("departure_delay")
    checked = sched.isNotNull() & actual.isNotNull() & delay.isNotNull()
    gap = F.pmod(clock_minutes(actual) - clock_minutes(sched) - delay, F.lit(1440))
    return f.groupBy("airline").agg(
        F.count_if(checked).alias("checked_rows"),
        F.count_if(checked & (gap != 0)).alias("mismatched_rows"),
    )


def speed_outliers(spark: SparkSession, source_dir: str, max_mph: float = 700.0) -> DataFrame:
    """Flights whose distance and air time imply an impossible ground speed,
    plus flights with a non-positive air time (speed NULL)."""
    f = sources(spark, source_dir).flights()
    air, dist = F.col("air_time"), F.col("distance")
    speed = F.when(air > 0, dist * 60.0 / air)
    out = f.where(dist.isNotNull() & air.isNotNull() & ((air <= 0) | (speed > max_mph)))
    return out.select("year", "month", "day", "airline", "flight_number", "origin_airport",
                      "destination_airport", "distance", "air_time", speed.cast("double").alias("speed_mph"))


def airport_code_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: rows, rows with a code that is not three upper-case letters,
    and rows with an all-digit code (numeric airport ids)."""
    f = sources(spark, source_dir).flights()

    def odd(c):
        return ~F.coalesce(F.col(c).rlike("^[A-Z]{3}$"), F.lit(False))

    def numeric(c):
        return F.coalesce(F.col(c).rlike("^[0-9]+$"), F.lit(False))

    return f.groupBy("month").agg(
        F.count(F.lit(1)).alias("flight_rows"),
        F.count_if(odd("origin_airport") | odd("destination_airport")).alias("anomalous_rows"),
        F.count_if(numeric("origin_airport") | numeric("destination_airport")).alias("numeric_rows"),
    )


def delay_totals_by_role(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Per delay cause: its total over the fact and over the rows of both marts, so a
    fault in the marts or a fan-out from repeated airport keys shows."""
    def totals_of(df: DataFrame, prefix: str, name: str) -> DataFrame:
        sums = df.agg(*[F.coalesce(F.sum(F.col(prefix + c).cast("bigint")), F.lit(0)).alias(c) for c in DELAY_CAUSES])
        return sums.unpivot([], DELAY_CAUSES, "measure", name)

    joined = (totals_of(fact, "", "fact_total")
              .join(totals_of(origin_mart(fact, airports), "total_", "origin_total"), "measure")
              .join(totals_of(destination_mart(fact, airports), "total_", "destination_total"), "measure"))
    return joined.withColumn("matches", (F.col("fact_total") == F.col("origin_total"))
                             & (F.col("fact_total") == F.col("destination_total")))


def fact_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each delay total between the fact and both marts. The fact is first
    totalled by carrier and route, in one scan of the flights."""
    src = sources(spark, source_dir)
    totals = fact_totals(src.flights(), src.airlines(), ["origin_airport", "destination_airport"])
    return delay_totals_by_role(totals, src.airports())


def repeated_lookup_keys(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes that a list holds more than once, by the flights column that looks them
    up (role), and the flight rows that the lookup would add."""
    lists = {"airline": (airlines, "AIRLINE"), "origin_airport": (airports, "AIRPORT"), "destination_airport": (airports, "AIRPORT")}
    repeated = reduce(DataFrame.unionByName, [
        table.where(F.col("IATA_CODE").isNotNull()).groupBy(F.lit(role).alias("role"), F.col("IATA_CODE").alias("iata_code"))
        .agg(F.count("*").alias("list_rows"), F.count_distinct(name).alias("distinct_names")).where("list_rows > 1")
        for role, (table, name) in lists.items()])
    codes = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("iata_code")) for role in lists]))
    used = flights.select(codes.alias("c")).groupBy("c.role", "c.iata_code").agg(F.count("*").alias("n"))
    found = repeated.join(used, ["role", "iata_code"], "left").withColumn("flight_rows", F.coalesce("n", F.lit(0)))
    return found.select("role", "iata_code", "list_rows", "distinct_names", "flight_rows",
                        (F.col("flight_rows") * (F.col("list_rows") - 1)).alias("extra_rows"))


def lookup_key_gate(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Repeated codes in the landed lists. With ``raise_on_failure`` any such code stops
    the run before a build."""
    src = sources(spark, source_dir)
    found = repeated_lookup_keys(src.flights(), src.landed_airlines(), src.landed_airports())
    if raise_on_failure and (first := found.first()):
        raise ValueError(f"{first['role']} code {first['iata_code']} is listed {first['list_rows']} times")
    return found
