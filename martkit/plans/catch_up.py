"""Build the marts of missed days as they would have stood on each of them.

A flight's figures count from the load that reported them until a later load reports it
again. So every report adds its figures on one day and takes them back on another. Sums of
these changes, carried forward from day to day, give the mart of every date in one pass
over the reports, whatever the number of dates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.star import lookup, maybe_broadcast, totals
from martkit.plans.tables import DELAY_CAUSES, sources
from martkit.plans.warehouse import ORIGIN_MART_NAME
from martkit.runtime import new_run_dir
from martkit.sinks.files import date_stamp, snapshot_path, swap_into_place

_ROUTE = ["airline", "origin_airport"]


def daily_changes(reports: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """(run_date, airline, origin_airport, flights and the delay causes): what each day
    from ``first`` to ``last`` changes; the first day holds all that came before it."""
    first, last = (F.lit(day).cast("date") for day in (first, last))
    record = F.struct(*_ROUTE, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in DELAY_CAUSES])
    loaded = reports.where(F.col("load_date") <= last).groupBy("flight_id", "load_date").agg(
        F.max_by(record, "report_id").alias("record"))
    replaced = F.lead("load_date").over(Window.partitionBy("flight_id").orderBy("load_date"))
    begins = F.struct(F.greatest("load_date", first).alias("run_date"), F.lit(1).alias("sign"))
    ends = F.struct(F.greatest("replaced", first).alias("run_date"), F.lit(-1).alias("sign"))
    changes = loaded.withColumn("replaced", replaced).select(
        "record.*", F.explode(F.when(F.col("replaced").isNull(), F.array(begins)).otherwise(F.array(begins, ends))).alias("change"))
    return changes.groupBy("change.run_date", *_ROUTE).agg(
        F.sum("change.sign").alias("flights"), *[F.sum(F.col("change.sign") * F.col(c)).alias(c) for c in DELAY_CAUSES])


def totals_by_date(changes: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The changes summed up to each date, for carriers and airports with flights by then."""
    figures = ["flights", *DELAY_CAUSES]
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("run_date")
    unchanged = changes.select(*_ROUTE).distinct().select(dates, *_ROUTE, *[F.lit(0).cast("bigint").alias(c) for c in figures])
    by_date = changes.unionByName(unchanged).groupBy("run_date", *_ROUTE).agg(*[F.sum(c).alias(c) for c in figures])
    so_far = Window.partitionBy(*_ROUTE).orderBy("run_date")
    return by_date.select("run_date", *_ROUTE, *[F.sum(c).over(so_far).alias(c) for c in figures]).where("flights > 0")


def marts_as_of(reports: DataFrame, airlines: DataFrame, airports: DataFrame,
                first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The origin delay mart of every date from ``first`` to ``last``, from the reports
    loaded by then. A date's rows don't depend on the range or on later loads."""
    state = totals_by_date(daily_changes(reports, first, last), first, last)
    named = lookup(state.withColumnRenamed("airline", "code"), airlines, "code", "iata_code", columns=["airline"])
    # Carriers without flights by a date stand in its mart without an airport.
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("run_date")
    flying = state.select(F.col("run_date").alias("on"), F.col("airline").alias("used")).where("used is not null").distinct()
    idle = airlines.select("iata_code", "airline", dates).join(
        maybe_broadcast(flying), (F.col("run_date") == F.col("on")) & (F.col("iata_code") == F.col("used")), "left_anti")
    fact = named.unionByName(idle.select("run_date", "airline"), allowMissingColumns=True)
    return totals(lookup(fact, airports, "origin_airport", "iata_code", columns=["airport"]),
                  ["run_date", "airline", "airport"], DELAY_CAUSES)


def catch_up_marts(spark: SparkSession, source_dir: str, first_date: dt.date | str = "2024-07-01",
                   last_date: dt.date | str = "2024-07-03", output_root: str | None = None) -> DataFrame:
    """Build the origin delay marts of missed dates, write each under its own date stamp,
    and return them all. Marts of other dates stay as they are."""
    src = sources(spark, source_dir).daily()
    root = output_root or new_run_dir(spark, "catch-up")
    run = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"
    marts = marts_as_of(src.flights(), src.airlines(), src.airports(), first_date, last_date)
    # One job writes all dates; each date's folder then moves to its own name.
    marts.write.parquet(f"{run}/all")
    stored = spark.read.schema(marts.schema).parquet(f"{run}/all")
    stamped = stored.withColumn("stamp", F.date_format("run_date", "yyyyMMdd"))
    stamped.repartition("stamp").write.partitionBy("stamp").parquet(f"{run}/dates")
    for (day,) in stored.select("run_date").distinct().orderBy("run_date").collect():
        swap_into_place(spark, f"{run}/dates/stamp={date_stamp(day)}", snapshot_path(root, ORIGIN_MART_NAME, day),
                        f"{run}/replaced/{date_stamp(day)}")
    return stored
