"""Match the nodes of one network to those of another by the lengths of their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.runtime import ensure_checkpoint_dir

ROUNDS = 8
SHARPNESS = 3


def _both_ways(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.unionByName(edges.select(F.col(a).alias(b), F.col(b).alias(a), "length")).distinct()


def _only_best(scored: DataFrame) -> DataFrame:
    """(node, place, score) where the place is the node's single best and the node the
    place's. Equal scores settle nothing."""
    marked = scored
    for side in ("node", "place"):
        top = Window.partitionBy(side)
        marked = marked.withColumn("best", F.max("score").over(top)).where("score = best")
        marked = marked.withColumn("ties", F.count("*").over(top)).where("ties = 1").drop("best", "ties")
    # A node whose best place went to another node is not given its second best.
    best_of_place = scored.groupBy("place").agg(F.max("score").alias("most"))
    return marked.join(best_of_place, "place").where("score = most").select("node", "place", "score")


def match_by_lengths(unnamed: DataFrame, named: DataFrame, enough: int = 2, well_known: DataFrame | None = None) -> DataFrame:
    """(node, place, agreeing): which place each node of ``unnamed`` (node, other, length)
    stands for, given the same kind of edges between places, ``named`` (place, to, length).

    A node may stand for a place if an edge of one is as long as an edge of the other. At
    first every candidate counts alike. In each round a candidate gains weight with the
    weight of the neighbours that would stand at the other end, so what few nodes settle
    spreads through the network. In the end a node is matched if one place alone agrees
    with most of its matched neighbours, at least ``enough`` of them; one suffices for the
    nodes in ``well_known`` (node). No place is given twice.

    Both networks are far smaller than the rows they come from: an edge appears once.
    ``other`` may also name a place, which then stands for itself.
    """
    ensure_checkpoint_dir(unnamed.sparkSession)
    places = named.select("place").union(named.select("to")).distinct()
    edges = _both_ways(unnamed, "node", "other").join(places.withColumnRenamed("place", "node"), "node", "left_anti")
    fixed = places.withColumnRenamed("place", "fixed")
    fits = (edges.join(_both_ways(named, "place", "to"), "length").join(fixed, F.col("other") == F.col("fixed"), "left")
            .where("fixed is null or fixed = to").select("node", "other", "place", "to").distinct().checkpoint())
    itself = fits.where("other = to").select(F.col("other").alias("node"), F.col("to").alias("place"), F.lit(1.0).alias("weight")).distinct()
    weights = fits.select("node", "place").distinct().withColumn("weight", F.lit(1.0)).unionByName(itself)

    def supported(weights: DataFrame) -> DataFrame:
        """The weight of each candidate's neighbours, of each the heaviest that fits."""
        at_end = weights.select(F.col("node").alias("other"), F.col("place").alias("to"), "weight")
        heaviest = fits.join(at_end, ["other", "to"]).groupBy("node", "place", "other").agg(F.max("weight").alias("weight"))
        return heaviest.groupBy("node", "place").agg(F.sum("weight").alias("score"))

    for _ in range(ROUNDS):
        sharp = F.pow("score", F.lit(SHARPNESS))
        gained = supported(weights).select("node", "place", (sharp / F.sum(sharp).over(Window.partitionBy("node"))).alias("gained"))
        # Half of the old weight stays, or two neighbours could keep changing places.
        weights = weights.join(gained, ["node", "place"]).select(
            "node", "place", ((F.col("weight") + F.col("gained")) / 2).alias("weight")).unionByName(itself).checkpoint()

    matched = _only_best(weights.withColumnRenamed("weight", "score"))
    for _ in range(2):
        agreeing = supported(matched.select("node", "place", F.lit(1.0).alias("weight")).unionByName(itself).distinct())
        settled = _only_best(agreeing)
        if well_known is None:
            settled = settled.where(F.col("score") >= enough)
        else:
            known = well_known.select(F.col("node").alias("known")).distinct()
            settled = settled.join(known, F.col("node") == F.col("known"), "left").where(
                (F.col("score") >= enough) | F.col("known").isNotNull()).drop("known")
        matched = settled.checkpoint()
    return matched.select("node", "place", F.col("score").cast("int").alias("agreeing"))
