"""Delay distributions, aircraft counts, busiest routes and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.sampling import bernoulli_sample
from martkit.operators.sketches import approx_distinct, approx_quantiles, exact_quantiles, top_k_counts
from martkit.plans.measures import flight_date, is_completed
from martkit.plans.tables import FLIGHT_COLUMNS, sources


def exact_delay_median_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of arrival delay of completed flights
    per origin airport (linear interpolation between closest ranks)."""
    f = sources(spark, source_dir).flights().where(is_completed())
    q = exact_quantiles(f, ["origin_airport"], "arrival_delay", {"median_delay": 0.5, "p90_delay": 0.9})
    return q.select("origin_airport", F.col("n").alias("completed"), "median_delay", "p90_delay")


def distinct_tails_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier code: flights rows and the exact number of distinct tail numbers."""
    f = sources(spark, source_dir).flights()
    return f.groupBy("airline").agg(F.count(F.lit(1)).alias("flight_rows"),
                                    F.count_distinct("tail_number").alias("distinct_tails"))


def approx_delay_percentiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival delay of completed
    flights per carrier code, in one pass with a fixed-size sketch per group."""
    f = sources(spark, source_dir).flights().where(is_completed())
    q = approx_quantiles(f, ["airline"], "arrival_delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)
    return q.select("airline", F.col("n").alias("completed"), *[F.col(c).cast("int") for c in ("p50", "p90", "p99")])


def approx_distinct_tails(spark: SparkSession, source_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Per carrier code and month: exact rows and a HyperLogLog++ estimate of
    distinct tail numbers."""
    f = sources(spark, source_dir).flights().withColumn("flight_date", flight_date()).where(
        F.col("flight_date").isNotNull())
    return f.groupBy("airline", F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flight_rows"), approx_distinct("tail_number", relative_sd).alias("approx_tails"))


def heavy_hitter_routes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed routes by flight count. Counts are exact
    (spill-capable hash aggregation); only ``k`` rows per task reach the final
    merge."""
    f = sources(spark, source_dir).flights()
    top = top_k_counts(f, ["origin_airport", "destination_airport"], k, "est_flights")
    return top.select(F.col("rank").cast("int"), "origin_airport", "destination_airport", "est_flights")


def stratified_flight_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                             seed: int = 20240101) -> DataFrame:
    """About ``fraction`` of each carrier's flights, drawn reproducibly and
    independently of row values."""
    f = sources(spark, source_dir).flights()
    return bernoulli_sample(f, fraction, seed).select(*FLIGHT_COLUMNS)
