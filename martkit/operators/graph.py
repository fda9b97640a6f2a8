"""Iterative graph algorithms as DataFrame jobs.

Graphs are edge tables (``src``, ``dst`` and, for PageRank, ``weight``). Each
iteration is a join of the current node values with the edges and an
aggregation per node; the edge table is hash-partitioned by ``src`` once, so
every iteration shuffles only the node values. Lineage is cut with reliable
checkpoints in the session's checkpoint folder every few iterations, so a lost
executor recomputes at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.runtime import ensure_checkpoint_dir

CHECKPOINT_EVERY = 10


def nodes_of(edges: DataFrame) -> DataFrame:
    """Distinct node ids appearing at either end of an edge."""
    return (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
            .where(F.col("node").isNotNull()).distinct())


def _prepare_edges(edges: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(edges.sparkSession)
    return edges.repartition("src").checkpoint()


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
             max_iterations: int = 500) -> DataFrame:
    """PageRank with teleport (1 - damping) / N and the mass of nodes without
    out-edges spread evenly over all N nodes; scores sum to 1.

    Solves y = M y + b with M = damping * P (P: weight-normalised transitions)
    and b = 1 / N; the normalised solution y / sum(y) is exactly that PageRank
    vector. Unlike the textbook iteration it needs no global dangling-mass sum
    per step, so no per-iteration round trip to the driver.

    Iterates until the largest change of a normalised score, checked every few
    iterations, bounds the remaining error below ``tolerance`` times the
    smallest possible score; raises if ``max_iterations`` do not suffice.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    matrix = _prepare_edges(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("__out") * damping).alias("m")))
    nodes = nodes_of(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    constant = y = nodes.select("node", F.lit(1.0 / n).alias("y"))
    q = damping ** CHECKPOINT_EVERY
    previous = None
    for i in range(1, max_iterations + 1):
        spread = (y.join(matrix, y["node"] == matrix["src"])
                  .select(F.col("dst").alias("node"), (F.col("y") * F.col("m")).alias("y")))
        y = constant.union(spread).groupBy("node").agg(F.sum("y").alias("y"))
        if i % CHECKPOINT_EVERY == 0:
            y = y.checkpoint()
            if previous is not None:
                paired = y.join(previous, "node")
                totals = paired.agg(F.sum("y").alias("t"), F.sum("prev").alias("pt")).first()
                delta = paired.agg(F.max(F.abs(F.col("y") / F.lit(totals["t"])
                                               - F.col("prev") / F.lit(totals["pt"])))).first()[0]
                # A contraction by q over CHECKPOINT_EVERY iterations leaves at
                # most delta * q / (1 - q) of error after a change of delta.
                if delta * q / (1 - q) <= tolerance * (1 - damping) / n:
                    break
            previous = y.select("node", F.col("y").alias("prev"))
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iterations} iterations")
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id of the node's
    connected component, direction ignored. Min-label propagation: each round
    every node takes the smallest label among itself and its neighbours; it
    stops when no label changes."""
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _prepare_edges(both.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    labels = nodes_of(edges).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = labels.join(both, labels["node"] == both["src"]).select(F.col("dst").alias("node"), "label")
        new = labels.union(offered).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def hop_distances(edges: DataFrame, start: str) -> DataFrame:
    """(node, hops): fewest directed edges from ``start``; NULL when unreachable.
    Breadth-first search, one frontier expansion per round."""
    directed = _prepare_edges(edges.select("src", "dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    spark = edges.sparkSession
    visited = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = visited
    for hop in count(1):
        reached = (frontier.join(directed, frontier["node"] == directed["src"]).select(F.col("dst").alias("node"))
                   .distinct().join(visited, "node", "left_anti"))
        reached = reached.select("node", F.lit(hop).alias("hops")).checkpoint()
        if reached.limit(1).count() == 0:
            break
        visited = visited.union(reached).checkpoint()
        frontier = reached
    all_nodes = nodes_of(edges).union(spark.createDataFrame([(start,)], "node string")).distinct()
    return all_nodes.join(visited, "node", "left")

