"""Star-schema joins and totals.

A fact table is large and grows; lookup (dimension) tables are small. Shuffling
the fact on a lookup key sends every row of a popular key to one task, so when
a lookup table passes the size guard it is broadcast and the fact is never
shuffled for the join. Lookups above the guard fall back to a shuffled join,
where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.runtime import is_broadcastable


def maybe_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``dim`` with a broadcast hint when it passes the row-count guard."""
    return F.broadcast(dim) if is_broadcastable(dim, max_rows) else dim


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[str] | None = None, prefix: str = "",
           max_rows: int | None = None) -> DataFrame:
    """Left join of ``fact`` to ``dim`` on ``fact_key = dim_key``.

    Every fact row is kept: paired with each matching dimension row (a repeated
    key fans out) or once with NULL dimension columns. NULL keys never match.
    ``columns`` selects the dimension columns to add (all but the key by
    default), each renamed with ``prefix``.
    """
    keep = list(columns) if columns is not None else [c for c in dim.columns if c != dim_key]
    key_alias = "__lookup_key"
    right = dim.select(F.col(dim_key).alias(key_alias), *[F.col(c).alias(prefix + c) for c in keep])
    right = maybe_broadcast(right, max_rows)
    return fact.join(right, fact[fact_key] == right[key_alias], "left").drop(key_alias)


def denormalize(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                max_rows: int | None = None) -> DataFrame:
    """Full outer join of ``fact`` and ``dim`` on ``fact_key = dim_key``.

    Returns every fact row with its matching dimension rows (or NULLs), plus
    every dimension row that matches no fact row, with NULL fact columns.

    This is a left join plus the dimension rows anti-joined against the fact's
    distinct keys (a one-column, partially aggregated scan). Spark can broadcast the
    dimension of a left join, or split a popular key between tasks; a full outer
    join allows neither.
    """
    matched = fact.join(maybe_broadcast(dim, max_rows), fact[fact_key] == dim[dim_key], "left")
    used_keys = fact.select(F.col(fact_key).alias("__used_key")).where(F.col("__used_key").isNotNull()).distinct()
    idle = dim.join(used_keys, dim[dim_key] == used_keys["__used_key"], "left_anti")
    return matched.unionByName(idle, allowMissingColumns=True)


def totals(df: DataFrame, by: Sequence[str | Column], measures: Sequence[str],
           prefix: str = "total_", cast: str = "bigint") -> DataFrame:
    """Sum each measure per group as ``<prefix><measure>``.

    NULL keys form their own group; a group whose values are all NULL sums to
    NULL. Spark aggregates partially before the shuffle, so only one row per
    group and task crosses the network.
    """
    return df.groupBy(*by).agg(*[F.sum(F.col(m)).cast(cast).alias(prefix + m) for m in measures])
