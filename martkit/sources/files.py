"""CSV drops and dated snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sinks.files import snapshot_path


class SnapshotMissing(FileNotFoundError):
    """Raised when a dated snapshot that should exist is not found."""


def read_csv_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files with a header; every column is text and empty fields are NULL."""
    return spark.read.options(header=True, inferSchema=False, **options).csv(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None,
               **options) -> DataFrame:
    """Read one table written by :func:`martkit.sinks.write_table`.

    With a schema, partition columns keep their declared types (a text value
    such as '007' stays text) and the columns come back in the schema's order.
    """
    reader = spark.read.options(**options)
    if fmt == "csv":
        reader = reader.option("header", True).option("pathGlobFilter", "*.csv")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise SnapshotMissing(path) from exc
        raise
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_snapshot(spark: SparkSession, root: str, name: str, run_date: dt.date | str,
                  schema: StructType | None = None, fmt: str = "csv", **options) -> DataFrame:
    """Read every part file of one dated snapshot as a single table.

    A snapshot that does not exist raises :class:`SnapshotMissing`; it never
    reads as an empty table.
    """
    return read_table(spark, snapshot_path(root, name, run_date), fmt, schema, **options)
