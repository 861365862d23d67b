"""Curation of raw topic messages: repair what can be repaired, keep every position once, set the rest aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import messages as msg
from roadpulse.session import bounded_broadcast


def repair_positions(messages: DataFrame, road_links: DataFrame) -> DataFrame:
    """Every message with its position fields as far as they can be made out, and a ``reason`` if it is of no use.

    Beyond what plain decoding accepts, a message may be a list of one object, its
    keys may differ in case and its numbers may be quoted. A link is matched to the
    road network, if need be without regard to case and outer spaces. The reason is
    null for a message that names a vehicle, a time and a link and moves.
    """
    fields = msg.lenient_fields("value")
    read = messages.select("partition", "offset", "value", fields.alias("_p"))
    found = read.select("partition", "offset", "value", F.col("_p").isNull().alias("unreadable"), "_p.*")

    names = road_links.where(F.col("link").isNotNull()).select("link")
    exact = bounded_broadcast(names.select("link", F.col("link").alias("same")).distinct())
    alike = bounded_broadcast(names.groupBy(_plain("link").alias("plain")).agg(F.min("link").alias("alike")))
    matched = found.join(exact, "link", "left").withColumn("plain", _plain("link")).join(alike, "plain", "left")
    matched = matched.withColumn("link", F.coalesce("same", "alike"))
    reason = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.col("name").isNull(), "no name")
        .when(F.col("t").isNull(), "no time")
        .when(F.col("link").isNull(), "no link")
        .when(F.coalesce(F.col("v") <= 0, F.lit(True)), "not moving")
    )
    return matched.select("partition", "offset", "value", *schemas.POSITION_COLUMNS, reason.alias("reason"))


def _plain(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def curated_positions(repaired: DataFrame) -> DataFrame:
    """One row per vehicle and time of the useful messages: the one that was sent first."""
    rest = [c for c in schemas.POSITION_COLUMNS if c not in ("name", "t")]
    first = F.min(F.struct("partition", "offset", *rest)).alias("first")
    kept = repaired.where(F.col("reason").isNull()).groupBy("name", "t").agg(first)
    return kept.select("name", "t", "first.*").select("partition", "offset", *schemas.POSITION_COLUMNS)


def write_curated(repaired: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean position table, and the messages of no use with their reason; a rerun replaces both."""
    curated_positions(repaired).write.mode("overwrite").parquet(clean_path)
    useless = repaired.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    useless.write.mode("overwrite").parquet(quarantine_path)
