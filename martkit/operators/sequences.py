"""Ordered sequences within small groups: numbering, previous-row links and
runs of consecutive flagged rows.

Windows are partitioned by the sequence key (for example one aircraft on one
day), so each window holds a handful of rows and the work spreads over every
key; no key can gather an unbounded share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_order(df: DataFrame, leading: Sequence[str], exclude: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULLs-first order by ``leading`` and then every other column
    in table order, so rows that differ anywhere get a defined order and only
    identical rows tie."""
    rest = [c for c in df.columns if c not in leading and c not in exclude]
    return [F.col(c).asc_nulls_first() for c in [*leading, *rest]]


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... within each key in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  columns: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add, for each named column, the value of the preceding row in the key's order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({prefix + c: F.lag(c).over(w) for c in columns})


def longest_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: Column) -> DataFrame:
    """Per key: rows, flagged rows and the longest run of consecutive flagged
    rows in the given order (gaps and islands: unflagged rows seen so far
    identify the run a flagged row belongs to)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = df.withColumn("__flag", flag).withColumn(
        "__run", F.sum((~F.col("__flag")).cast("int")).over(w))
    runs = marked.groupBy(*keys, "__run").agg(F.count(F.lit(1)).alias("__n"),
                                              F.count_if("__flag").alias("__late"))
    return runs.groupBy(*keys).agg(F.sum("__n").cast("int").alias("rows"),
                                   F.sum("__late").cast("int").alias("flagged"),
                                   F.max("__late").cast("int").alias("longest_run"))
