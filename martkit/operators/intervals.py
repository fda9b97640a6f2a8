"""Pairs of rows whose times lie within a range of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(left: DataFrame, right: DataFrame, on: Sequence[str], left_at: str, right_at: str,
                 least: int, most: int) -> DataFrame:
    """Inner join on the columns ``on`` where ``right_at - left_at`` lies between ``least``
    and ``most``, both included. Other columns must have different names.

    A plain join on the keys would pair all rows of a key before comparing times. Here
    time is cut into buckets as long as the range. A right row lies in one bucket, and the
    times that fit a left row touch two at most. So a busy key is spread over its buckets,
    and a pair is compared only if it fits or nearly does. Rows without a time or key have
    no partner.
    """
    if most < least:
        raise ValueError("the range is empty")
    width = most - least + 1

    def bucket(at):
        return F.floor(at / width)

    first, last = bucket(F.col(left_at) + least), bucket(F.col(left_at) + most)
    spread = left.withColumn("__bucket", F.explode(F.array_distinct(F.array(first, last))))
    placed = right.withColumn("__bucket", bucket(F.col(right_at)))
    gap = F.col(right_at) - F.col(left_at)
    return spread.join(placed, [*on, "__bucket"]).where(gap.between(least, most)).drop("__bucket")
