"""Operators that relate observations to the road network (``road_links``).

The network table is bounded by the size of the road network, not by the
number of observations, so it is broadcast behind a row-count check
(``bounded_broadcast``). Wherever the output is per (instant or hour, link),
observations are aggregated first and the much smaller aggregate is joined
to the network, which also acts as the "link is a road link" filter since
link names are unique in the network table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.positions import hour_of, is_moving, is_valid_number
from roadpulse.session import bounded_broadcast


def _net(road_links: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(road_links.select("link", *cols).where(F.col("link").isNotNull()))


def on_road_links(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Rows whose link equals a road link name exactly (left semi join)."""
    return positions.join(_net(road_links), "link", "left_semi")


def congestion_index_hourly(moving: DataFrame, road_links: DataFrame) -> DataFrame:
    """Hourly mean moving speed per road link and its ratio to free-flow speed."""
    agg = moving.groupBy(hour_of("t").alias("hour"), "link").agg(
        F.count(F.lit(1)).alias("records"), F.avg("v").alias("avg_speed")
    )
    return agg.join(_net(road_links, "free_flow_speed"), "link").select(
        "hour",
        "link",
        "records",
        "avg_speed",
        (F.col("avg_speed") / F.col("free_flow_speed")).alias("speed_ratio"),
    )


CONGESTION_INDEX_HOURLY_SQL = """
SELECT CAST(floor(t / 3600) AS INTEGER) AS hour, p.link, count(*) AS records, avg(v) AS avg_speed,
       avg(v) / any_value(r.free_flow_speed) AS speed_ratio
FROM trajectories p JOIN road_links r ON p.link = r.link
WHERE v > 0 AND NOT isnan(v) GROUP BY 1, 2
"""


def slowest_links_per_hour(index: DataFrame, k: int = 3, min_records: int = 20) -> DataFrame:
    """Per hour, the ``k`` well-observed links with the lowest mean speed.

    The window is partitioned by hour over an aggregate of at most
    hours x links rows.
    """
    w = Window.partitionBy("hour").orderBy(F.col("avg_speed").asc(), F.col("link").asc())
    return (
        index.where(F.col("records") >= min_records)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour", "rank", "link", "avg_speed", "records")
    )


SLOWEST_LINKS_PER_HOUR_SQL = f"""
SELECT hour, CAST(rank AS INTEGER) AS rank, link, avg_speed, records FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY avg_speed, link) AS rank
  FROM ({CONGESTION_INDEX_HOURLY_SQL}) c WHERE records >= 20) r
WHERE rank <= 3
"""


def link_density_per_km(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Vehicles (sum of platoon sizes) per instant and road link, per km and as jam occupancy."""
    agg = positions.groupBy("t", "link").agg(F.sum("dn").cast("bigint").alias("vehicles"))
    net = _net(road_links, "length", "lanes", "jam_density")
    return agg.join(net, "link").select(
        F.col("t").alias("time"),
        "link",
        "vehicles",
        (F.col("vehicles") / (F.col("length") / 1000)).alias("density_per_km"),
        (F.col("vehicles") / (F.col("length") * F.col("lanes") * F.col("jam_density"))).alias("occupancy"),
    )


LINK_DENSITY_PER_KM_SQL = """
SELECT t AS time, p.link, CAST(sum(dn) AS BIGINT) AS vehicles,
       sum(dn) / (any_value(r.length) / 1000) AS density_per_km,
       sum(dn) / (any_value(r.length) * any_value(r.lanes) * any_value(r.jam_density)) AS occupancy
FROM trajectories p JOIN road_links r ON p.link = r.link GROUP BY t, p.link
"""


def stopped_queue_per_link(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Stopped vehicles (v = 0) per instant and road link and their share of jam capacity."""
    agg = (
        positions.where(F.col("v") == 0)
        .groupBy("t", "link")
        .agg(F.count(F.lit(1)).alias("stopped_records"), F.sum("dn").cast("bigint").alias("stopped_vehicles"))
    )
    net = _net(road_links, "length", "lanes", "jam_density")
    return agg.join(net, "link").select(
        F.col("t").alias("time"),
        "link",
        "stopped_records",
        "stopped_vehicles",
        (F.col("stopped_vehicles") / (F.col("length") * F.col("lanes") * F.col("jam_density"))).alias("queue_share"),
    )


STOPPED_QUEUE_PER_LINK_SQL = """
SELECT t AS time, p.link, count(*) AS stopped_records, CAST(sum(dn) AS BIGINT) AS stopped_vehicles,
       sum(dn) / (any_value(r.length) * any_value(r.lanes) * any_value(r.jam_density)) AS queue_share
FROM trajectories p JOIN road_links r ON p.link = r.link WHERE v = 0 GROUP BY t, p.link
"""


def network_coverage(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per road link: records, moving records and first/last instant seen (links never seen included)."""
    agg = positions.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_moving("v"), 1)).alias("moving_records"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    return (
        road_links.select("link")
        .join(agg, "link", "left")
        .select(
            "link",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("moving_records", F.lit(0)).cast("bigint").alias("moving_records"),
            "first_t",
            "last_t",
        )
    )


NETWORK_COVERAGE_SQL = """
SELECT r.link, count(p.link) AS records,
       count(p.link) FILTER (WHERE p.v > 0 AND NOT isnan(p.v)) AS moving_records,
       min(p.t) AS first_t, max(p.t) AS last_t
FROM road_links r LEFT JOIN trajectories p ON p.link = r.link GROUP BY r.link
"""


def fundamental_diagram(positions: DataFrame, road_links: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Mean speed and flow per link and density bin (density in vehicles/km/lane)."""
    per_instant = (
        positions.where(is_valid_number("v") & (F.col("v") >= 0))
        .groupBy("t", "link")
        .agg(F.sum("dn").alias("veh"), F.avg("v").alias("u"))
    )
    net = _net(road_links, "length", "lanes")
    k = F.col("veh") / (F.col("length") / 1000) / F.col("lanes")
    return (
        per_instant.join(net, "link")
        .select("link", k.alias("k"), "u")
        .withColumn("q", F.col("k") * F.col("u") * 3.6)
        .groupBy("link", F.floor(F.col("k") / bin_width).cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("instants"), F.avg("u").alias("avg_speed"), F.avg("q").alias("avg_flow"))
    )


FUNDAMENTAL_DIAGRAM_SQL = """
WITH i AS (
  SELECT p.t, p.link, sum(dn) / (any_value(r.length) / 1000) / any_value(r.lanes) AS k, avg(v) AS u
  FROM trajectories p JOIN road_links r ON p.link = r.link
  WHERE v IS NOT NULL AND NOT isnan(v) AND v >= 0 GROUP BY p.t, p.link)
SELECT link, CAST(floor(k / 5) AS INTEGER) AS bin, count(*) AS instants, avg(u) AS avg_speed,
       avg(k * u * 3.6) AS avg_flow
FROM i GROUP BY 1, 2
"""


def headway_stats_per_link(distinct_positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Spacing to the vehicle ahead per road link, from distinct rows with a recorded spacing."""
    agg = (
        distinct_positions.where(F.col("s").isNotNull())
        .groupBy("link")
        .agg(
            F.count(F.when(F.col("s") > 0, 1)).alias("leader_records"),
            F.avg(F.when(F.col("s") > 0, F.col("s"))).alias("avg_spacing"),
            F.min(F.when(F.col("s") > 0, F.col("s"))).alias("min_spacing"),
            (F.count(F.when(F.col("s") == -1, 1)) / F.count(F.lit(1))).alias("no_leader_share"),
        )
    )
    return agg.join(_net(road_links), "link", "left_semi")


HEADWAY_STATS_PER_LINK_SQL = """
SELECT p.link, count(*) FILTER (WHERE s > 0) AS leader_records,
       avg(s) FILTER (WHERE s > 0) AS avg_spacing, min(s) FILTER (WHERE s > 0) AS min_spacing,
       (count(*) FILTER (WHERE s = -1)) / count(*) AS no_leader_share
FROM (SELECT DISTINCT * FROM trajectories) p JOIN road_links r ON p.link = r.link
WHERE s IS NOT NULL GROUP BY p.link
"""


def hourly_network_summary(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Network-wide records, distinct vehicles, mean moving speed and stopped share per hour."""
    rows = on_road_links(positions.where(is_valid_number("v")), road_links)
    return rows.groupBy(hour_of("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("name").alias("vehicles"),
        F.avg(F.when(F.col("v") > 0, F.col("v"))).alias("avg_speed"),
        (F.count(F.when(F.col("v") == 0, 1)) / F.count(F.lit(1))).alias("stopped_share"),
    )


HOURLY_NETWORK_SUMMARY_SQL = """
SELECT CAST(floor(t / 3600) AS INTEGER) AS hour, count(*) AS records, count(DISTINCT name) AS vehicles,
       avg(v) FILTER (WHERE v > 0) AS avg_speed, (count(*) FILTER (WHERE v = 0)) / count(*) AS stopped_share
FROM trajectories p WHERE v IS NOT NULL AND NOT isnan(v) AND link IN (SELECT link FROM road_links)
GROUP BY 1
"""


def time_loss(distinct_positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Vehicle-hours spent and lost on each road link and in the queue at each origin, with their share of all loss.

    A row stands for ``dn`` vehicles during one time step. On a link it loses what driving at
    free-flow speed would have saved; waiting at an origin loses all of it.
    """
    hours = F.col("dn") * schemas.TIME_STEP / 3600
    free = F.col("free_flow_speed")
    slower = F.when(F.col("v") >= free, 0.0).otherwise(1 - F.try_divide("v", free))
    driving = distinct_positions.where(is_valid_number("v") & (F.col("v") >= 0)).join(_net(road_links, "free_flow_speed"), "link")
    waiting = distinct_positions.where(F.col("link") == schemas.WAITING_MARKER)
    rows = driving.select(F.lit("link").alias("kind"), F.col("link").alias("place"), hours.alias("hours"), (hours * slower).alias("lost"))
    rows = rows.unionByName(waiting.select(F.lit("origin").alias("kind"), F.col("orig").alias("place"), hours.alias("hours"), hours.alias("lost")))
    places = rows.groupBy("kind", "place").agg(F.sum("hours").alias("vehicle_hours"), F.sum("lost").alias("lost_hours"))
    total = F.sum("lost_hours").over(Window.partitionBy())  # one row per place of the network
    return places.withColumn("lost_share", F.when(total != 0, F.col("lost_hours") / total))


TIME_LOSS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trajectories),
 r AS (
  SELECT 'link' AS kind, d.link AS place, dn * 5 / 3600 AS hours,
         dn * 5 / 3600 * CASE WHEN v >= free_flow_speed THEN 0 ELSE 1 - v / free_flow_speed END AS lost
  FROM d JOIN road_links n ON d.link = n.link WHERE v >= 0 AND NOT isnan(v)
  UNION ALL
  SELECT 'origin', orig, dn * 5 / 3600, dn * 5 / 3600 FROM d WHERE link = 'waiting_at_origin_node'),
 p AS (SELECT kind, place, sum(hours) AS vehicle_hours, sum(lost) AS lost_hours FROM r GROUP BY kind, place)
SELECT *, lost_hours / nullif(sum(lost_hours) OVER (), 0) AS lost_share FROM p
"""
