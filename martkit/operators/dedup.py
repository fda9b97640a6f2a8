"""Repeated rows: exact duplicates, repeated natural keys and the current row
of a key.

All three are aggregations: Spark combines repeats inside each task before the
shuffle, so even a row repeated across a third of the table costs one row per
task on the network. NULLs compare equal to NULLs, as in GROUP BY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (all columns compared, NULLs equal)."""
    return df.distinct()


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of the columns. A hash skips NULLs, so it also takes in which
    columns are NULL: (NULL, 1) and (1, NULL) differ."""
    nulls = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *nulls).alias(f"__hash{seed}") for seed in (0, 1)]


def repeated_keys(df: DataFrame, key: Sequence[str], rows_name: str = "rows",
                  distinct_name: str = "distinct_rows") -> DataFrame:
    """Key values held by more than one row, with their row count and the
    number of distinct whole rows among them.

    The rows of a key are told apart by 128 bits of hash, so that a task holds the
    key and two numbers for each row instead of all its columns.
    """
    hashed = [f.name for f in df.schema if f.name not in key and isinstance(f.dataType, AtomicType)]
    kept = [c for c in df.columns if c not in hashed]
    per_row = df.groupBy(*kept, *row_hashes(hashed)).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("__copies").alias(rows_name),
                                        F.count(F.lit(1)).alias(distinct_name))
    return per_key.where(F.col(rows_name) > 1)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key value: the row that is greatest under ``order``.

    Computed with ``max_by`` over a struct of the row. Each task first reduces its
    own rows to one per key, so a hot key costs one row per task in the shuffle.
    Spark sorts the rows by key for this, as it does for any aggregate of text.
    """
    ordering = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in key]).agg(F.max_by(row, ordering).alias("__row"))
    return picked.select("__row.*")
