"""Close a finished run: keep its positions and current statistics by hour, and start the next run afresh.

Archived rows lie in a folder for each run and hour, so that a reader of one hour opens no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.session import new_work_dir
from roadpulse.streaming.pipeline import StreamStores, current_link_stats, raw_rows


def _hour(t: str) -> Column:
    return F.when(F.abs(t) < float("inf"), F.floor(F.col(t) / 3600).try_cast("int"))  # NaN is above infinity


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and a checksum that does not depend on their order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20)"))).first())


def archived_positions(spark: SparkSession, archive: str, run_id: int) -> DataFrame:
    """The nine position columns and ``hour`` of an archived run."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POSITION)
    return spark.read.schema(f"{schema}, run_id BIGINT, hour INT").parquet(f"{archive}/positions").where(F.col("run_id") == run_id).drop("run_id")


def archived_stats(spark: SparkSession, archive: str, run_id: int) -> DataFrame:
    """Time, link, count, mean speed and ``hour`` of an archived run."""
    schema = "time DOUBLE, link STRING, vcount BIGINT, vspeed DOUBLE, run_id BIGINT, hour INT"
    return spark.read.schema(schema).parquet(f"{archive}/stats").where(F.col("run_id") == run_id).drop("run_id")


def archive_run(spark: SparkSession, st: StreamStores, archive: str, run_id: int) -> StreamStores:
    """Archive what the stores of a finished run hold, and return new, empty stores for the next one.

    Archiving a run again replaces its hours with the same rows; other runs stay. Raises unless
    the archive then holds just what both stores do. The finished run's stores are no longer
    needed after that; they stay until their owner deletes them.
    """
    parts = [
        ("positions", raw_rows(spark, st), "t", archived_positions),
        ("stats", current_link_stats(spark, st), "time", archived_stats),
    ]
    for name, rows, time, archived in parts:
        (
            rows.withColumns({"run_id": F.lit(run_id).cast("bigint"), "hour": _hour(time)})
            .hint("rebalance", "hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "hour")
            .parquet(f"{archive}/{name}")
        )
        if _digest(rows) != _digest(archived(spark, archive, run_id).select(*rows.columns)):
            raise RuntimeError(f"the archived {name} of run {run_id} differ from the live ones")
    return StreamStores(new_work_dir(spark, "run"), st.fmt)


def contents(spark: SparkSession, archive: str, run_id: int) -> DataFrame:
    """What an archived run holds for each hour; the null hour has the rows without a usable time."""
    timed = F.when(F.col("hour").isNotNull(), F.col("t"))
    hours = archived_positions(spark, archive, run_id).groupBy("hour").agg(
        F.count(F.lit(1)).alias("positions"), F.countDistinct("link").alias("links"),
        F.min(timed).alias("first_t"), F.max(timed).alias("last_t"),
    )
    stats = archived_stats(spark, archive, run_id).groupBy(F.col("hour").alias("stats_hour")).agg(F.count(F.lit(1)).alias("statistics"))
    return hours.join(stats, F.col("hour").eqNullSafe(F.col("stats_hour")), "left").select(
        "hour", "positions", F.coalesce("statistics", F.lit(0)).cast("bigint").alias("statistics"), "links", "first_t", "last_t"
    )
