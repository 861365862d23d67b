"""Jobs over the road network graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import graph, trips
from roadpulse.plans.network_jobs import road_links
from roadpulse.plans.trajectory_jobs import positions


def network_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected part of every node: the least node name in it and its size."""
    return graph.strongly_connected(road_links(spark, data_dir))


def fastest_route_times(spark: SparkSession, data_dir: str, source: str = "M01") -> DataFrame:
    """Least travel time from ``source`` to each reachable node, links weighted by observed traversal times."""
    times = trips.complete_traversal_times(positions(spark, data_dir))
    weights = graph.link_weights(road_links(spark, data_dir), times)
    start = spark.range(1).select(F.lit(source).alias("source"))
    return graph.shortest_times(weights, start).select("node", "travel_time")


def od_travel_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip time per origin and destination, beside the fastest time through an empty network."""
    driven = trips.trip_summaries(positions(spark, data_dir)).where(F.col("trip_time").isNotNull())
    return graph.travel_time_index(driven, road_links(spark, data_dir))


def junction_closure_impact(spark: SparkSession, data_dir: str, closed_node: str = "J0612") -> DataFrame:
    """Which trips a closed junction would cut off or lengthen, and by how much."""
    return graph.closure_impact(trips.trip_ends(positions(spark, data_dir)), road_links(spark, data_dir), closed_node)
