"""Time-series operators over per-instant link statistics.

Windows here are partitioned by ``link`` over ``link_stats`` rows, never
over raw positions: a link has at most one statistic per instant, so a
window partition is bounded by the run length over the time step even for
a link that carries a large share of all position rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.session import bounded_broadcast


def jam_episodes(stats: DataFrame, road_links: DataFrame, ratio: float = 0.3, step: float = schemas.TIME_STEP) -> DataFrame:
    """Runs of consecutive instants (``step`` apart) in which a road link's mean speed is below ``ratio`` x free flow."""
    net = bounded_broadcast(road_links.select("link", "free_flow_speed").where(F.col("link").isNotNull()))
    jammed = stats.join(net, "link").where(F.col("vspeed") < F.lit(ratio) * F.col("free_flow_speed"))
    w = Window.partitionBy("link").orderBy("time")
    prev = F.lag("time").over(w)
    starts = jammed.withColumn("_new", (prev.isNull() | (F.col("time") - prev != step)).cast("int"))
    numbered = starts.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("link", "_episode").agg(
        F.min("time").alias("start_t"),
        F.max("time").alias("end_t"),
        F.count(F.lit(1)).alias("instants"),
        F.min("vspeed").alias("min_speed"),
    ).drop("_episode")


JAM_EPISODES_SQL = """
WITH s AS (SELECT t AS time, link, avg(v) AS vspeed FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY t, link),
j AS (SELECT s.* FROM s JOIN road_links r ON s.link = r.link WHERE vspeed < 0.3 * r.free_flow_speed),
g AS (SELECT *, CASE WHEN lag(time) OVER (PARTITION BY link ORDER BY time) IS NULL
                       OR time - lag(time) OVER (PARTITION BY link ORDER BY time) <> 5 THEN 1 ELSE 0 END AS nw FROM j),
e AS (SELECT *, sum(nw) OVER (PARTITION BY link ORDER BY time ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT link, min(time) AS start_t, max(time) AS end_t, count(*) AS instants, min(vspeed) AS min_speed
FROM e GROUP BY link, ep
"""


def rolling_link_speed(stats: DataFrame, span: int = 55) -> DataFrame:
    """Mean per-instant speed of each link over the instants in [time - span, time].

    ``span`` is whole seconds (55 covers one minute of 5-second instants).
    """
    w = Window.partitionBy("link").orderBy("time").rangeBetween(-int(span), 0)
    return stats.select(
        "time",
        "link",
        "vspeed",
        F.avg("vspeed").over(w).alias("rolling_speed"),
        F.count(F.lit(1)).over(w).alias("rolling_rows"),
    )


ROLLING_LINK_SPEED_SQL = """
WITH s AS (SELECT t AS time, link, avg(v) AS vspeed FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY t, link)
SELECT time, link, vspeed,
  avg(vspeed) OVER (PARTITION BY link ORDER BY time RANGE BETWEEN 55 PRECEDING AND CURRENT ROW) AS rolling_speed,
  count(*) OVER (PARTITION BY link ORDER BY time RANGE BETWEEN 55 PRECEDING AND CURRENT ROW) AS rolling_rows
FROM s
"""


def speed_anomalies(stats: DataFrame, min_rows: int = 30, threshold: float = 3.0) -> DataFrame:
    """Instants whose speed lies more than ``threshold`` population deviations from the link's mean."""
    per_link = (
        stats.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("vspeed").alias("m"), F.stddev_pop("vspeed").alias("sd"))
        .where((F.col("n") >= min_rows) & (F.col("sd") > 0))
    )
    z = (F.col("vspeed") - F.col("m")) / F.col("sd")
    return (
        stats.join(per_link, "link")
        .where(F.abs(F.col("vspeed") - F.col("m")) > F.lit(threshold) * F.col("sd"))
        .select("time", "link", "vspeed", z.alias("z"))
    )


SPEED_ANOMALIES_SQL = """
WITH s AS (SELECT t AS time, link, avg(v) AS vspeed FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY t, link),
l AS (SELECT link, count(*) AS n, avg(vspeed) AS m, stddev_pop(vspeed) AS sd FROM s WHERE link IS NOT NULL GROUP BY link)
SELECT time, s.link, vspeed, (vspeed - m) / sd AS z FROM s JOIN l ON s.link = l.link
WHERE n >= 30 AND sd > 0 AND abs(vspeed - m) > 3 * sd
"""


def congestion_propagation(episodes: DataFrame, road_links: DataFrame, horizon: float = 300.0) -> DataFrame:
    """Jam on link L at ``start_t`` followed within ``horizon`` by a jam on a link U feeding L.

    A band join: episodes are bucketed by ``floor(start / horizon)``; a
    downstream episode probes its own bucket and the next, so each episode
    meets only upstream episodes near it in time instead of every episode
    of the feeding link.
    """
    links = road_links.select("link", "from_node", "to_node").where(F.col("link").isNotNull())
    feeds = bounded_broadcast(
        links.alias("u")
        .join(links.alias("l"), F.col("u.to_node") == F.col("l.from_node"))
        .select(F.col("l.link").alias("link"), F.col("u.link").alias("upstream_link"))
    )
    down = (
        episodes.select("link", "start_t")
        .join(feeds, "link")
        .withColumn("bucket", F.explode(F.array(F.floor(F.col("start_t") / horizon), F.floor(F.col("start_t") / horizon) + 1)))
    )
    up = episodes.select(
        F.col("link").alias("upstream_link"),
        F.col("start_t").alias("upstream_start_t"),
        F.floor(F.col("start_t") / horizon).alias("bucket"),
    )
    pairs = down.join(up, ["upstream_link", "bucket"]).where(
        (F.col("upstream_start_t") >= F.col("start_t")) & (F.col("upstream_start_t") <= F.col("start_t") + horizon)
    )
    return pairs.select(
        "link", "start_t", "upstream_link", "upstream_start_t", (F.col("upstream_start_t") - F.col("start_t")).alias("lag")
    )


CONGESTION_PROPAGATION_SQL = f"""
WITH e AS ({JAM_EPISODES_SQL}),
f AS (SELECT l.link AS link, u.link AS upstream_link FROM road_links u JOIN road_links l ON u.to_node = l.from_node)
SELECT d.link, d.start_t, f.upstream_link, u.start_t AS upstream_start_t, u.start_t - d.start_t AS lag
FROM e d JOIN f ON d.link = f.link JOIN e u ON u.link = f.upstream_link
WHERE u.start_t >= d.start_t AND u.start_t <= d.start_t + 300
"""
