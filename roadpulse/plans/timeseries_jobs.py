"""Batch jobs over per-instant link statistics of the trajectory export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import timeseries
from roadpulse.plans.network_jobs import road_links
from roadpulse.plans.trajectory_jobs import link_stats


def jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.jam_episodes(link_stats(spark, data_dir), road_links(spark, data_dir))


def rolling_link_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_link_speed(link_stats(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.speed_anomalies(link_stats(spark, data_dir))


def congestion_propagation(spark: SparkSession, data_dir: str, horizon: float = 300.0) -> DataFrame:
    return timeseries.congestion_propagation(jam_episodes(spark, data_dir), road_links(spark, data_dir), horizon)
