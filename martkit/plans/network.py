"""The route network: airports as nodes, flights as directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.graph import connected_components, hop_distances, pagerank
from martkit.plans.tables import sources
from martkit.runtime import ensure_checkpoint_dir


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, weight): flights per directed route (origin to destination), counted
    in one scan and stored, because every graph job reads them again and again."""
    ensure_checkpoint_dir(flights.sparkSession)
    return (flights.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")).where("src is not null and dst is not null").checkpoint())


def airport_network_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of airports in the route network weighted by flight counts."""
    ranks = pagerank(route_edges(sources(spark, source_dir).flights()))
    return ranks.select(F.col("node").alias("airport_code"), "score")


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the route network (direction ignored): each airport
    with the smallest code of its part and the part's size."""
    comp = connected_components(route_edges(sources(spark, source_dir).flights()))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("airport_code"),
                                                F.col("component").alias("component_id"), "component_size")


def busiest_origin(edges: DataFrame) -> str | None:
    """The origin airport with the most flights (ties to the smallest code)."""
    top = edges.groupBy("src").agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "src").first()
    return None if top is None else top["src"]


def hub_hop_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest legs from the busiest hub to every airport (NULL if unreachable)."""
    edges = route_edges(sources(spark, source_dir).flights())
    hub = busiest_origin(edges)
    if hub is None:
        return spark.createDataFrame([], "airport_code string, hub string, hops int")
    hops = hop_distances(edges, hub)
    return hops.select(F.col("node").alias("airport_code"), F.lit(hub).alias("hub"), F.col("hops").cast("int"))
