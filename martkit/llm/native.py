"""Building blocks shared by the operators: words, bound values, prefix sums."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import martkit
from martkit.runtime import new_run_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK = 256

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text: Column) -> Column:
    """Words of a text; NULL counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _sums_before(values: Column, start: Column) -> Column:
    state = F.struct(start.cast("long").alias("sum"), F.expr("cast(array() as array<bigint>)").alias("before"))
    return F.aggregate(
        values, state,
        lambda acc, x: F.struct((acc["sum"] + x).alias("sum"), F.array_append(acc["before"], acc["sum"]).alias("before")),
        lambda acc: acc["before"])


def sums_before(values: Column) -> Column:
    """For each element of an array of longs, the sum of the elements before it.

    Appending copies an array, so the sums are built in chunks: the work stays
    close to linear for arrays of any length.
    """
    def chunked(v: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _CHUNK).cast("int")),
                             lambda i: F.slice(v, i * _CHUNK + 1, F.lit(_CHUNK)))
        return let(pieces, lambda p: let(
            _sums_before(F.transform(p, total), F.lit(0)),
            lambda offsets: F.flatten(F.zip_with(p, offsets, _sums_before))))

    return let(values, lambda v: F.when(F.size(v) > 0, chunked(v)).otherwise(
        F.expr("cast(array() as array<bigint>)")))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    What follows reads the finished table, so it is neither computed twice nor
    lost with an executor, and Spark knows its true size when it plans joins. The
    shuffle files that led to it are removed at once instead of some time later.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder where the driver found it.

    Workers on the same machine or with a shared folder need no more. Elsewhere ship
    the package with ``--py-files``; a folder that does not exist there does no harm.
    """
    folder = str(Path(martkit.__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, paths)])
