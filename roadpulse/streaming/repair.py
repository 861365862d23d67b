"""Rebuild statistics that the statistics query missed while it was down.

The raw store holds every message, so a statistic that counts fewer vehicles than the raw
rows of its instant and link has a gap. Only such statistics are added to the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import saved
from roadpulse.sources import stores
from roadpulse.streaming.pipeline import StreamStores, current_link_stats, link_stats_stream, raw_rows

#: Batch ids of repairs start here, where no stream gets to, so that a resumed query overwrites none of them.
FIRST_REPAIR = 1 << 40


def find_gaps(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Statistics of the raw rows that ``current`` lacks or counts otherwise, with the count stored there (or 0)."""
    # grouping both sides together compares null times and links like any other
    sides = link_stats_stream(raw).withColumn("stored", F.lit(False)).unionByName(current.withColumn("stored", F.lit(True)))
    pick = lambda column, stored: F.max(F.when(F.col("stored") == stored, F.col(column)))
    both = sides.groupBy("time", "link").agg(
        F.coalesce(pick("vcount", True), F.lit(0)).cast("bigint").alias("stored_vcount"),
        pick("vcount", False).alias("vcount"), pick("vspeed", False).alias("vspeed"),
    )
    return both.where("vcount != stored_vcount")


def repair_statistics(spark: SparkSession, st: StreamStores, run_id: int = 0) -> DataFrame:
    """Add what the log of ``st`` misses as newer revisions of ``run_id``, and return those repairs.

    The stores hold one run. Raises if they still disagree afterwards, as they do when
    messages arrive meanwhile; a second repair then settles the rest.
    """
    gaps = saved(find_gaps(raw_rows(spark, st), current_link_stats(spark, st)))
    if gaps.isEmpty():
        return gaps
    last = stores.read_log(spark, st.log, st.fmt).agg(F.max("batch_id")).first()[0]
    batch = F.lit(max(last + 1, FIRST_REPAIR)).cast("bigint")
    rows = gaps.drop("stored_vcount").withColumns({"run_id": F.lit(run_id).cast("bigint"), "batch_id": batch})
    stores.write_log_batches(rows, st.log, st.fmt, unique=True)
    if not find_gaps(raw_rows(spark, st), current_link_stats(spark, st)).isEmpty():
        raise RuntimeError("raw store and statistics still disagree")
    return gaps
