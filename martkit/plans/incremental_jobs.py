"""Daily incremental upkeep of the origin delay mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.incremental import MergedTotals
from martkit.operators.star import lookup
from martkit.plans.measures import flight_date
from martkit.plans.tables import DELAY_CAUSES, MART_SCHEMA, sources
from martkit.plans.warehouse import clean
from martkit.runtime import new_run_dir
from martkit.sinks.files import write_table

# Batch id of the rows without a real flight date, applied after every dated batch.
UNDATED_BATCH = "undated"


def daily_origin_totals(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin delay totals per batch (flight date as YYYY-MM-DD, or 'undated'),
    carrier name and airport name, in one aggregation over the flights."""
    cleaned = clean(flights).withColumn("batch_id", F.coalesce(
        F.date_format(flight_date(), "yyyy-MM-dd"), F.lit(UNDATED_BATCH)))
    named = lookup(cleaned, airlines, "id_airline", "iata_code", columns=["airline"])
    paired = lookup(named, airports, "origin_airport", "iata_code", columns=["airport"])
    return paired.groupBy("batch_id", "airline", "airport").agg(
        *[F.sum(c).cast("bigint").alias("total_" + c) for c in DELAY_CAUSES])


def merge_daily_batches(spark: SparkSession, per_batch: DataFrame, store: MergedTotals) -> DataFrame:
    """Apply every batch of ``per_batch`` to ``store`` in date order (undated
    last) and return the stored mart."""
    batches = sorted(r[0] for r in per_batch.select("batch_id").distinct().collect())
    ordered = [b for b in batches if b != UNDATED_BATCH] + [b for b in batches if b == UNDATED_BATCH]
    for batch_id in ordered:
        store.apply(per_batch.where(F.col("batch_id") == batch_id), batch_id)
    return store.current()


def incremental_mart_merge(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Replay the flights as daily batches merged into a stored origin mart.

    The per-day totals are computed in one pass and written once, one small
    file per day, so each day's merge reads only that day's totals and the
    stored mart: at most one row per (carrier, airport) each.
    """
    src = sources(spark, source_dir)
    root = output_root or new_run_dir(spark, "incremental-mart")
    per_batch = daily_origin_totals(src.flights(), src.airlines(), src.airports())
    write_table(per_batch, f"{root}/daily_totals", partition_by=["batch_id"], cluster="hash")
    stored_batches = spark.read.schema(per_batch.schema).parquet(f"{root}/daily_totals")
    store = MergedTotals(spark, f"{root}/mart", ["airline", "airport"], ["total_" + c for c in DELAY_CAUSES],
                         MART_SCHEMA)
    return merge_daily_batches(spark, stored_batches, store)
