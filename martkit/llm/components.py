"""Connected components of a link table that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.native import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); component is the smallest
    node that links reach. Nodes that are their own component are left out.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until the links no longer change. A round needs only
    minima and joins, so a node with very many links is no burden to one task, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    now = stored(links.where(a != b).select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    mark = _mark(now)
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        outward = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(lowest, "a").select(F.explode(F.array(
            F.struct(a, F.col("least").alias("b")), F.struct(b.alias("a"), F.col("least").alias("b")))).alias("link"))
        now = stored(inward.select("link.*").where(a != b).distinct(), "links")
        before, mark = mark, _mark(now)
        if mark == before:
            return now.select(a.alias("node"), b.alias("component"))


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
