"""Membership checks whose results are stored for each load and merge into one report.

A load is checked once. What it adds to the report is a few numbers and its smallest
offending values, and these merge: counts add up, and the smallest values of all loads are
among the smallest of each. So a daily run reads its own load and the small stored results,
never the loads before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.quality import SAMPLE_SIZE, Check
from martkit.operators.star import maybe_broadcast
from martkit.sinks.files import overwrite_partitions

RESULT_SCHEMA = ("position int, column_name string, load_rows bigint, load_unexpected bigint, "
                 "sample array<string>, load date")


def check_loads(rows: DataFrame, load: str, checks: Sequence[tuple[int, Check]], parents: Mapping[str, DataFrame],
                sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Results (RESULT_SCHEMA) of ``found_in`` checks, given with their positions, for
    each load in ``rows``; ``load`` names the column with its date, which may be NULL.

    All loads and checks share one scan. Rows are counted by value before anything is
    compared, so a frequent value is one row a task.
    """
    values = F.array(*[F.struct(F.lit(p).alias("position"), F.lit(c.column).alias("column_name"),
                                F.col(c.column).cast("string").alias("value")) for p, c in checks])
    counted = (rows.select(F.col(load).alias("load"), F.explode(values).alias("v")).select("load", "v.*")
               .groupBy("load", "position", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    keys = reduce(DataFrame.unionByName, [
        parents[c.parent[0]].select(F.lit(p).alias("of"), F.col(c.parent[1]).cast("string").alias("key")) for p, c in checks])
    keys = keys.where("key is not null").distinct()
    known = counted.join(maybe_broadcast(keys), (F.col("position") == F.col("of")) & (F.col("value") == F.col("key")), "left")
    offends = F.col("value").isNotNull() & F.col("key").isNull()
    place = F.row_number().over(Window.partitionBy("load", "position", "offends").orderBy("value"))
    ranked = known.withColumn("offends", offends).withColumn("place", place)
    return ranked.groupBy("position", "column_name", "load").agg(
        F.sum("n").alias("load_rows"), F.coalesce(F.sum(F.when(F.col("offends"), F.col("n"))), F.lit(0)).alias("load_unexpected"),
        F.sort_array(F.collect_list(F.when(F.col("offends") & (F.col("place") <= sample_size), F.col("value")))).alias("sample"),
    ).select("position", "column_name", "load_rows", "load_unexpected", "sample", "load")


def store_results(results: DataFrame, path: str) -> None:
    """Add the loads' results to those in ``path``; a load checked before is replaced."""
    overwrite_partitions(results, path, ["load"])


def running_report(spark: SparkSession, path: str, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """For each stored load and check its own figures, and those of all loads up to it, in
    date order with the load without a date last."""
    stored = spark.read.schema(RESULT_SCHEMA).parquet(path)
    # One row a load and check: a decade of daily loads is a few thousand rows a check.
    by_date = F.struct(F.col("load").isNull().alias("undated"), "load", "load_rows", "load_unexpected", "sample")
    loads = stored.groupBy("position", "column_name").agg(F.sort_array(F.collect_list(by_date)).alias("loads"))
    figures = "struct<load_date:date,load_rows:bigint,load_unexpected:bigint,row_count:bigint,unexpected_count:bigint,sample:array<string>>"
    start = F.expr(f"cast(array() as array<{figures}>)")

    def add(report, load):
        last = F.try_element_at(report, F.lit(-1))
        sample = F.slice(F.sort_array(F.array_union(F.coalesce(last["sample"], F.expr("cast(array() as array<string>)")), load["sample"])), 1, sample_size)
        return F.array_append(report, F.struct(
            load["load"].alias("load_date"), load["load_rows"].alias("load_rows"), load["load_unexpected"].alias("load_unexpected"),
            (F.coalesce(last["row_count"], F.lit(0)) + load["load_rows"]).alias("row_count"),
            (F.coalesce(last["unexpected_count"], F.lit(0)) + load["load_unexpected"]).alias("unexpected_count"),
            sample.alias("sample")).cast(figures))

    merged = loads.select("position", "column_name", F.explode(F.aggregate("loads", start, add)).alias("at"))
    return merged.select("at.load_date", "position", "column_name", "at.load_rows", "at.load_unexpected", "at.row_count",
                         "at.unexpected_count", (F.col("at.unexpected_count") == 0).alias("success"), "at.sample")
