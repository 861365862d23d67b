"""Batch jobs that relate the trajectory export to the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import network
from roadpulse.plans.trajectory_jobs import moving_positions, positions
from roadpulse.sources.tables import read_road_links, table_path


def road_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_road_links(spark, table_path(data_dir, "road_links"))


def congestion_index_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.congestion_index_hourly(moving_positions(spark, data_dir), road_links(spark, data_dir))


def slowest_links_per_hour(spark: SparkSession, data_dir: str, k: int = 3, min_records: int = 20) -> DataFrame:
    return network.slowest_links_per_hour(congestion_index_hourly(spark, data_dir), k, min_records)


def link_density_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.link_density_per_km(positions(spark, data_dir), road_links(spark, data_dir))


def stopped_queue_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.stopped_queue_per_link(positions(spark, data_dir), road_links(spark, data_dir))


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.network_coverage(positions(spark, data_dir), road_links(spark, data_dir))


def fundamental_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.fundamental_diagram(positions(spark, data_dir), road_links(spark, data_dir))


def headway_stats_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct = positions(spark, data_dir).distinct()
    return network.headway_stats_per_link(distinct, road_links(spark, data_dir))


def hourly_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.hourly_network_summary(positions(spark, data_dir), road_links(spark, data_dir))


def network_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the network costs its users time, on links and in the queues at origins."""
    return network.time_loss(positions(spark, data_dir).distinct(), road_links(spark, data_dir))
