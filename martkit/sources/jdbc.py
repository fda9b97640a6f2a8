"""Relational database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, properties: dict | None = None,
                 column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int | None = None) -> dict[str, str]:
    """Options for a (optionally sliced) JDBC read.

    With ``column`` set, Spark reads ``num_partitions`` slices of the numeric
    column in parallel. The bounds only decide the slice width: the first slice
    also takes every value below the range and the NULLs, the last every value
    above it, so no row is lost or repeated whatever the bounds.
    """
    opts = {"url": url, "dbtable": table}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    if column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a sliced read needs lower_bound, upper_bound and num_partitions")
        opts.update(partitionColumn=column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    if fetch_size is not None:
        opts["fetchsize"] = str(fetch_size)
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              **slicing) -> DataFrame:
    """Read a whole database table, in parallel slices when ``column`` is given."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, properties, **slicing)).load()
