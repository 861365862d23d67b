"""Batch jobs over vehicles and trips, and data-quality jobs over the trajectory export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import quality, trips
from roadpulse.plans.network_jobs import road_links
from roadpulse.plans.trajectory_jobs import positions


def link_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.link_traversals(positions(spark, data_dir))


def link_travel_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.link_travel_time_stats(positions(spark, data_dir))


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_summaries(positions(spark, data_dir))


def od_matrix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.od_matrix_hourly(trip_summaries(spark, data_dir))


def turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.turning_movements(positions(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return trips.top_routes(positions(spark, data_dir), k)


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.vehicle_latest_state(positions(spark, data_dir))


def origin_waiting_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.origin_waiting_queue(positions(spark, data_dir))


def completed_trips_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.completed_trips_per_interval(positions(spark, data_dir))


def dedup_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_trajectories(positions(spark, data_dir))


def validate_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every trajectory row: name, t, link and its first failing check."""
    v = quality.validate_trajectories(positions(spark, data_dir), road_links(spark, data_dir))
    return v.select("name", "t", "link", "status")


def trajectory_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trajectory_quality_report(positions(spark, data_dir))


def write_dedup_trajectories(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the trajectory export without exact repeats to ``out_path``."""
    dedup_trajectories(spark, data_dir).write.mode("overwrite").parquet(out_path)


def write_validated_trajectories(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Split the trajectory export into a clean table and a quarantine table with status."""
    quality.write_validated(
        quality.validate_trajectories(positions(spark, data_dir), road_links(spark, data_dir)), clean_path, quarantine_path
    )
