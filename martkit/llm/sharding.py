"""Spread records over shards that may grow or shrink later.

Every shard draws a score for every record key by hashing both, and the record goes to
the shard with the highest score (rendezvous hashing). A score depends on one shard
alone. So a shard that is added takes records only into itself, one that is removed
gives up only its own, and a larger weight draws proportionally more records.

Placement looks at one row at a time. Only the numbering within shards needs a shuffle,
of a few numbers a row, and it counts small pieces of the table before it numbers their
rows, so no task ever holds a whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.native import let, stored

# Rows that one task numbers together, as a power of two.
_PIECE_BITS = 13


def shard_of(key: Column | Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes a record with this key.

    ``weights`` holds one positive number a shard. Keys are compared by their text, so
    the integer 5 and the text '5' share a shard, on every machine and in every run.
    Records with equal keys always do, and so do all records without a key.
    """
    if not weights or not all(w > 0 and math.isfinite(w) for w in weights):
        raise ValueError("every shard needs a positive weight")
    parts = [c.cast("string") for c in ([key] if isinstance(key, Column) else key)]

    def score(hashed: Column, shard: int) -> Column:
        # The logarithm of a uniform draw, divided by the weight: the largest of these
        # belongs to each shard with a probability in proportion to its weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(hashed, F.lit(shard)), 11) + 0.5) / float(2 ** 53)
        return F.struct((F.log(uniform) / float(weights[shard])).alias("score"), F.lit(shard).alias("shard"))

    return let(F.xxhash64(*parts), lambda hashed: F.array_max(
        F.array(*[score(hashed, shard) for shard in range(len(weights))]))["shard"])


def numbered(placed: DataFrame) -> DataFrame:
    """``placed`` (``shard`` and any other columns) plus ``slot``: the row's place in
    its shard, from 0 without gaps.

    Rows keep the order in which they stand in the table. The rows are stored once, so
    pass only the columns that the result needs. An existing column ``slot`` is replaced.
    """
    rows = placed.select(F.col("shard"), F.struct(*[c for c in placed.columns if c != "slot"]).alias("row"),
                         F.monotonically_increasing_id().alias("place"))
    rows = stored(rows, "shard-rows").withColumn("piece", F.shiftright("place", _PIECE_BITS))
    # One row for each shard and piece of the table; what stands before it is a running sum.
    pieces = rows.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")
    starts = pieces.select(F.col("shard").alias("of_shard"), F.col("piece").alias("of_piece"), before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("place")) - 1
    return (rows.withColumn("within", within)
            .join(starts, F.col("shard").eqNullSafe(F.col("of_shard")) & (F.col("piece") == F.col("of_piece")))
            .select("row.*", (F.col("start") + F.col("within")).alias("slot")))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write ``docs`` to ``path`` with one folder for each shard, ``shard=0`` and so on.

    A shard's rows may fill several files, each written by its own task, so a hot key
    or a heavy shard is no burden to one of them. A column ``shard`` is replaced.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), weights))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
