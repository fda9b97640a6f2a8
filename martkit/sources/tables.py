"""A folder of parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableSource:
    """Lazy access to the tables below ``root``.

    Each call returns a fresh lazy DataFrame, so Catalyst prunes columns and
    pushes filters into every scan separately.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
