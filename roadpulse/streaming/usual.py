"""The live feed beside a recorded usual day: where traffic is slower than is normal for the hour.

The aggregate holds one entry per (hour, link) and gives each one that a batch changes as a whole,
so late messages revise their hour and a repeated batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.positions import hour_of, is_moving
from roadpulse.operators import messages
from roadpulse.session import saved
from roadpulse.sources import stores

KEY = ["hour", "link"]
_SCHEMA = (
    "hour INT, link STRING, live_records BIGINT, live_speed DOUBLE, usual_records BIGINT, usual_speed DOUBLE, "
    "speed_ratio DOUBLE, bucket INT"
)


def _finite(column: str) -> Column:
    return F.abs(column) < float("inf")  # NaN is above infinity


def hourly_speeds(positions: DataFrame, name: str) -> DataFrame:
    """Number and mean speed of the moving rows per (hour, link), as ``<name>_records`` and ``<name>_speed``."""
    rows = positions.where(F.col("link").isNotNull() & _finite("t") & is_moving("v") & _finite("v"))
    return rows.groupBy(hour_of("t").alias("hour"), "link").agg(
        F.count(F.lit(1)).alias(f"{name}_records"), F.avg("v").alias(f"{name}_speed")
    )


def start_comparison(
    messages_stream: DataFrame, usual_day: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``path`` equal to the live speeds so far, each beside that of ``usual_day`` (recorded positions)."""
    usual = saved(hourly_speeds(usual_day, "usual"))
    live = hourly_speeds(messages.decode_positions(messages_stream, keep_key=False, fields=["t", "link", "v"]), "live")

    def merge(old, new):
        return new if old is None else old.join(new, KEY, "left_anti").select(*new.columns).unionByName(new)

    def write_batch(batch: DataFrame, _: int) -> None:
        rows = batch.join(usual, KEY, "left").select(
            *KEY, "live_records", "live_speed", F.coalesce("usual_records", F.lit(0)).cast("bigint").alias("usual_records"),
            "usual_speed", (F.col("live_speed") / F.col("usual_speed")).alias("speed_ratio"),
        )
        stores.upsert_bucketed(batch.sparkSession, rows, path, KEY, merge, buckets=16)

    w = live.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_comparison(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).drop("bucket")
