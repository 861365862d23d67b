"""Batch jobs over a stored snapshot of the position topic (``position_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.errors import NotFoundError
from roadpulse.operators import curation, messages
from roadpulse.plans import reports
from roadpulse.plans.network_jobs import road_links
from roadpulse.plans.trajectory_jobs import positions
from roadpulse.session import new_work_dir
from roadpulse.sources.tables import read_messages, table_path


def topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "position_messages"))


def decode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_positions(topic_snapshot(spark, data_dir))


def encode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_positions(positions(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.quarantine_bad_messages(topic_snapshot(spark, data_dir))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.message_quality_report(topic_snapshot(spark, data_dir))


def dedup_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.dedup_resent_messages(topic_snapshot(spark, data_dir))


def curate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean position table made from the topic; messages of no use go to a quarantine table beside it."""
    root = new_work_dir(spark, "curated")
    repaired = curation.repair_positions(topic_snapshot(spark, data_dir), road_links(spark, data_dir))
    curation.write_curated(repaired, f"{root}/positions", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/positions")


def late_message_report(spark: SparkSession, data_dir: str, lag: float = 30.0) -> DataFrame:
    return messages.late_message_report(topic_snapshot(spark, data_dir), lag)


def raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw position store as the stream job fills it: every message decoded."""
    return messages.raw_positions(topic_snapshot(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most recent raw positions: ``t`` descending (null last), then every column ascending."""
    topic = topic_snapshot(spark, data_dir)
    if topic.isEmpty():
        raise NotFoundError("no raw positions found")
    raw = messages.raw_positions(messages.maybe_latest(topic, n) if n > 0 else topic)
    rest = ["name", "dn", "orig", "dest", "link", "x", "s", "v"]
    return reports.latest(raw, n, "t", rest)


def sample_positions(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Any ``n`` raw positions, as a plain read with a limit returns them."""
    raw = raw_store(spark, data_dir)
    if raw.isEmpty():
        raise NotFoundError("no raw positions found")
    return reports.sample(raw, n)
