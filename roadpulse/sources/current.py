"""The current value of every statistic, kept as a table of its own beside the revision log.

Readers of the log fold all revisions again each time. This table holds one row per
(run_id, time, link) and is brought up to date by reading only the log files that were
added since: they are merged into the hours of recorded time that they touch.
Within an hour rows lie by link, so that a reader of some hours or links skips the rest.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.statslog import STAT_KEY, compact_stats_log
from roadpulse.sources import stores

#: Seconds of recorded time in a partition.
PERIOD = 3600
COLUMNS = [*STAT_KEY, "vcount", "vspeed", "batch_id"]
_SCHEMA = "time DOUBLE, link STRING, vcount BIGINT, vspeed DOUBLE, batch_id BIGINT, run_id BIGINT, period BIGINT"


def _period(time) -> F.Column:
    return F.floor(time / PERIOD).cast("bigint")


def _table(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).format(fmt).load(f"{path}/stats")


def read_current(
    spark: SparkSession, path: str, since: float | None = None, until: float | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Current statistics with ``since <= time < until``; hours outside are not read."""
    rows = _table(spark, path, fmt)
    if since is not None:
        rows = rows.where((F.col("period") >= _period(F.lit(float(since)))) & (F.col("time") >= since))
    if until is not None:
        rows = rows.where((F.col("period") <= _period(F.lit(float(until)))) & (F.col("time") < until))
    return rows.select(*COLUMNS)


def merge_log(spark: SparkSession, log_path: str, path: str, fmt: str = "parquet") -> int:
    """Bring the table at ``path`` up to date with the log at ``log_path``; returns how many log files were read.

    Files that were merged are listed beside the table. Where one of them is gone, its batch was
    written again and may have taken values back, so the table is built anew. The list is emptied
    before the table changes: after a merge that was cut short, the next one builds it anew too.
    Only names of files pass through the driver, as they do when Spark lists a table.
    """
    log = stores.read_log(spark, log_path, fmt)
    files = {unquote(f) for f in log.inputFiles()}
    listed = f"{path}/merged"
    merged = {r.file for r in spark.read.schema("file STRING").parquet(listed).collect()} if stores.path_exists(spark, listed) else set()
    anew = not merged or not merged <= files
    fresh = sorted(files if anew else files - merged)
    if not fresh:
        return 0
    spark.createDataFrame([], "file STRING").write.mode("overwrite").parquet(listed)

    rows = compact_stats_log(log if anew else stores.read_log_files(spark, log_path, fresh, fmt))
    if not anew:
        touched = rows.select(F.col("run_id").alias("run"), _period(F.col("time")).alias("hour")).distinct()
        first, last = touched.agg(F.min("hour"), F.max("hour")).first()
        near = F.col("period").isNull() | F.col("period").between(first, last)  # other hours are not even listed
        same = F.col("run_id").eqNullSafe(F.col("run")) & F.col("period").eqNullSafe(F.col("hour"))
        old = _table(spark, path, fmt).where(near).join(touched, same, "left_semi")
        rows = compact_stats_log(old.select(*COLUMNS).unionByName(rows))
    (
        rows.withColumn("period", _period(F.col("time")))
        .hint("rebalance", "run_id", "period")
        .sortWithinPartitions("run_id", "period", "link", "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if anew else "dynamic")
        .partitionBy("run_id", "period")
        .format(fmt)
        .save(f"{path}/stats")
    )
    spark.createDataFrame([(f,) for f in sorted(files)], "file STRING").coalesce(1).write.mode("overwrite").parquet(listed)
    return len(fresh)
