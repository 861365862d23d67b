"""Batch jobs over the trajectory export (``trajectories.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import linkstats
from roadpulse.plans import reports
from roadpulse.sources.tables import read_positions, table_path


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_positions(spark, table_path(data_dir, "trajectories"))


def scan_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row in the declared position schema; refuses a table without ``t``."""
    return positions(spark, data_dir)


def moving_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.moving_positions(positions(spark, data_dir))


def snapshot_at(spark: SparkSession, data_dir: str, instant: float = 28800.0) -> DataFrame:
    return linkstats.snapshot_at(positions(spark, data_dir), instant)


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.timeline(positions(spark, data_dir))


def moving_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.moving_per_tick(moving_positions(spark, data_dir))


def link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.link_stats(moving_positions(spark, data_dir))


def link_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.link_congestion(link_stats(spark, data_dir))


def avg_speed_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    moving = reports.require_rows(moving_positions(spark, data_dir), "moving positions")
    return linkstats.avg_speed_per_link(linkstats.link_stats(moving))


def top_congested_links(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_congested_from_positions(positions(spark, data_dir), k)


def top_density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.density_report(top_congested_links(spark, data_dir, 5))


def link_speed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.link_speed_extremes(moving_positions(spark, data_dir))


def weighted_link_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.weighted_link_speed(moving_positions(spark, data_dir))


def platoon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.platoon_counts(moving_positions(spark, data_dir))


def windowed_link_speed_30s(spark: SparkSession, data_dir: str, width: float = 30.0) -> DataFrame:
    return linkstats.windowed_link_speed(moving_positions(spark, data_dir), width)


def link_speed_range_30s(spark: SparkSession, data_dir: str, width: float = 30.0) -> DataFrame:
    return linkstats.windowed_link_speed_range(moving_positions(spark, data_dir), width)


def hourly_rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.hourly_rollup_totals(moving_positions(spark, data_dir))


def speed_histogram_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.speed_histogram(moving_positions(spark, data_dir))


def speed_quantiles_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.speed_quantiles(moving_positions(spark, data_dir))


def distinct_vehicles_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.distinct_vehicles_per_link(moving_positions(spark, data_dir))


def approx_distinct_vehicles_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkstats.approx_distinct_vehicles_per_link(moving_positions(spark, data_dir))
