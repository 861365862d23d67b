"""Batch jobs over the stored statistics revision log (``stats_revisions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.errors import NotFoundError
from roadpulse.operators import statslog
from roadpulse.plans import reports
from roadpulse.session import new_work_dir
from roadpulse.sources import current, stores
from roadpulse.sources.tables import read_stats_log, table_path

# Batches of a run that share a folder where a whole log is written at once.
BATCHES_PER_FOLDER = 1_000


def stats_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stats_log(spark, table_path(data_dir, "stats_revisions"))


def compact_stats_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return statslog.compact_stats_log(stats_log(spark, data_dir))


def write_compacted_stats(spark: SparkSession, log_path: str, out_path: str) -> None:
    """Write the current statistics of the log at ``log_path`` to ``out_path`` (beside it)."""
    stores.write_compacted(statslog.compact_stats_log(read_stats_log(spark, log_path)), out_path)


def idempotent_stats_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every logged row into a fresh log table on its natural key and read the table back.

    The table lives under the session's shared checkpoint folder.
    """
    target = new_work_dir(spark, "stats-log") + "/log"
    stores.write_log_batches(stats_log(spark, data_dir), target, span=BATCHES_PER_FOLDER)
    return stores.read_log(spark, target)


def merged_stats_log(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """Current statistics from a table that is brought up to date while the log grows.

    The stored batches reach a fresh log in ``steps`` parts, and each part is merged on its own.
    Each part of a run is one partition of that log.
    """
    folder, log = new_work_dir(spark, "current-stats"), stats_log(spark, data_dir)
    last = log.agg(F.max("batch_id")).first()[0] or 0
    span = max(1, -(-(last + 1) // steps))
    step = F.greatest(F.floor(F.col("batch_id") / span), F.lit(0))
    for k in range(steps):
        stores.write_log_batches(log.where(step == k), f"{folder}/log", span=span)
        current.merge_log(spark, f"{folder}/log", f"{folder}/current")
    return current.read_current(spark, f"{folder}/current")


def congestion_from_stats_log(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    log = reports.require_rows(stats_log(spark, data_dir), "statistics")
    return statslog.congestion_from_log(log, k)


def avg_speed_from_stats_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return statslog.avg_speed_from_log(reports.require_rows(stats_log(spark, data_dir), "statistics"))


def congestion_from_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return statslog.congestion_from_raw_log(stats_log(spark, data_dir))


def latest_stats(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent current statistics: time descending (null last), then the rest ascending."""
    log = stats_log(spark, data_dir)
    if log.isEmpty():
        raise NotFoundError("no statistics found")
    return reports.latest(statslog.current_stats(log), n, "time", ["link", "vcount", "vspeed"])


def sample_stats(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` stored statistics rows, as a plain read with a limit returns them."""
    return reports.sample(stats_log(spark, data_dir).select("time", "link", "vcount", "vspeed"), n)


def revision_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return statslog.revision_overcount(stats_log(spark, data_dir))


def stats_log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return statslog.stats_log_run_summary(stats_log(spark, data_dir))


def stats_log_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return statslog.revision_changes(stats_log(spark, data_dir))


def congestion_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion per link over the repeated simulation runs in ``replica_stats_log``."""
    return statslog.congestion_across_runs(read_stats_log(spark, table_path(data_dir, "replica_stats_log")))
