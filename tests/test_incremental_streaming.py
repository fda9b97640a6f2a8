"""Incremental and streaming upkeep: replays and restarts change nothing."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from martkit.functions.dates import calendar_date
from martkit.operators.incremental import MergedTotals
from martkit.plans.incremental_jobs import daily_origin_totals, merge_daily_batches
from martkit.plans.tables import DELAY_CAUSES, FLIGHT_SCHEMA, MART_SCHEMA
from martkit.plans.warehouse import clean
from martkit.operators.star import lookup
from martkit.streaming import jobs
from tests import oracle
from tests.flights import made_up_flights, write_tables

MEASURES = ["total_" + c for c in DELAY_CAUSES]


def flights_only_mart(flights, airlines, airports):
    named = lookup(clean(flights), airlines, "id_airline", "iata_code", columns=["airline"])
    paired = lookup(named, airports, "origin_airport", "iata_code", columns=["airport"])
    return paired.groupBy("airline", "airport").agg(*[F.sum(c).cast("bigint").alias("total_" + c)
                                                      for c in DELAY_CAUSES])


def test_merge_replays_change_nothing(spark, data_root, out_dir):
    src = f"{data_root}/odd"
    flights = spark.read.parquet(f"{src}/flights.parquet").where("month = 3 OR month IS NULL OR day > 30")
    airlines, airports = spark.read.parquet(f"{src}/airlines.parquet"), spark.read.parquet(f"{src}/airports.parquet")
    per_batch = daily_origin_totals(flights, airlines, airports).cache()
    store = MergedTotals(spark, out_dir, ["airline", "airport"], MEASURES, MART_SCHEMA)
    merged = merge_daily_batches(spark, per_batch, store).collect()
    expected = flights_only_mart(flights, airlines, airports).collect()
    assert oracle.mismatch(merged, expected) is None
    reopened = MergedTotals(spark, out_dir, ["airline", "airport"], MEASURES, MART_SCHEMA)
    version = reopened.version()
    assert reopened.apply(per_batch.where("batch_id = '2024-03-05'"), "2024-03-05") is False
    assert reopened.version() == version
    assert oracle.mismatch(reopened.current().collect(), expected) is None


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_streams_read_the_flights_table_in_either_layout(spark, data_root, out_dir, layout):
    src = f"{data_root}/odd"
    for name in ("airlines", "airports"):
        shutil.copy(f"{src}/{name}.parquet", f"{out_dir}/{name}.parquet")
    if layout == "folder":
        spark.read.parquet(f"{src}/flights.parquet").repartition(3).write.parquet(f"{out_dir}/flights.parquet")
    else:
        shutil.copy(f"{src}/flights.parquet", f"{out_dir}/flights.parquet")
    given = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{out_dir}/flights.parquet")
    assert oracle.mismatch(jobs.streaming_flight_dedup(spark, out_dir).collect(), given.distinct().collect()) is None
    airlines, airports = (spark.read.parquet(f"{src}/{n}.parquet") for n in ("airlines", "airports"))
    mart = jobs.streaming_origin_mart(spark, out_dir).collect()
    assert oracle.mismatch(mart, flights_only_mart(given, airlines, airports).collect()) is None
    assert jobs.streaming_reference_violations(spark, out_dir).count() > 0


def table_in_parts(spark, folder: str) -> str:
    """Source tables with flights dealt over six files, each with dates of all months."""
    flights = made_up_flights(spark, 4000)
    return write_tables(spark, folder, flights.union(flights.limit(200)).repartition(6))


def batches_with_rows(root: str) -> int:
    """Batches that took in files, by the progress that a stream saved."""
    return len([f for f in os.listdir(f"{root}/checkpoint/sources/0") if not f.startswith(".")])


def test_no_day_closes_before_all_parts_of_the_table_are_read(spark, out_dir):
    source = table_in_parts(spark, out_dir)
    got = jobs.streaming_daily_counts_watermark(spark, source, output_root=f"{out_dir}/run").collect()
    dated = spark.read.parquet(f"{source}/flights.parquet").select(
        "origin_airport", calendar_date("year", "month", "day").alias("flight_date")).where("flight_date is not null")
    last = dated.agg(F.max("flight_date")).first()[0]
    closed = dated.where(F.datediff(F.lit(last), "flight_date") >= 3).groupBy("origin_airport", "flight_date").count()
    assert len(got) > 100
    assert oracle.mismatch(got, closed.withColumnRenamed("count", "departures").collect()) is None
    assert batches_with_rows(f"{out_dir}/run") == 1


def test_state_of_rows_seen_lies_on_disk(spark, out_dir):
    source = table_in_parts(spark, out_dir)
    got = jobs.streaming_flight_dedup(spark, source, output_root=f"{out_dir}/run").collect()
    given = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{source}/flights.parquet")
    assert oracle.mismatch(got, given.distinct().collect()) is None
    assert batches_with_rows(f"{out_dir}/run") == 1
    # RocksDB keeps its tables in archives; the store in memory has none.
    assert glob.glob(f"{out_dir}/run/checkpoint/state/**/*.zip", recursive=True)
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")


@pytest.mark.parametrize("name", ["streaming_origin_mart", "streaming_reference_violations"])
def test_parts_of_the_table_make_one_batch(spark, out_dir, name):
    source = table_in_parts(spark, out_dir)
    assert getattr(jobs, name)(spark, source, output_root=f"{out_dir}/run").count() > 0
    assert batches_with_rows(f"{out_dir}/run") == 1
