"""Per-instant link statistics and the rollups built on them.

``link_stats`` is the core aggregate: record count and mean speed per
(instant, road link). It plans as a partial hash aggregate before the
shuffle, so a link that carries a large share of all rows is combined on
the map side and never lands whole in one task. Every rollup below groups
either the raw positions or these statistics with plain built-in
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.positions import hour_of, is_moving

# ---------------------------------------------------------------- filters


def moving_positions(positions: DataFrame) -> DataFrame:
    """Rows of moving vehicles (positive, non-NaN speed), unchanged, repeats kept."""
    return positions.where(is_moving("v"))


SCAN_TRAJECTORIES_SQL = "SELECT name, dn, orig, dest, t, link, x, s, v FROM trajectories"

MOVING_POSITIONS_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v
FROM trajectories WHERE v > 0 AND NOT isnan(v)
"""


def snapshot_at(positions: DataFrame, instant: float = 28800.0) -> DataFrame:
    """Every row at exactly one instant, moving or not."""
    return positions.where(F.col("t") == F.lit(float(instant)))


SNAPSHOT_AT_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v FROM trajectories WHERE t = 28800.0
"""

# ---------------------------------------------------------------- core aggregate


def link_stats(positions: DataFrame) -> DataFrame:
    """Count and mean speed per (instant, link); null ``link`` is a group.

    ``vcount`` counts rows (platoon size ignored, repeats counted);
    ``vspeed`` is the mean of non-null ``v``. Apply ``moving_positions``
    first for the moving-only statistics.
    """
    return (
        positions.groupBy("t", "link")
        .agg(F.count(F.lit(1)).alias("vcount"), F.avg("v").alias("vspeed"))
        .select(F.col("t").alias("time"), "link", "vcount", "vspeed")
    )


LINK_STATS_SQL = """
SELECT t AS time, link, count(*) AS vcount, avg(v) AS vspeed
FROM trajectories WHERE v > 0 AND NOT isnan(v)
GROUP BY t, link
"""


def link_congestion(stats: DataFrame) -> DataFrame:
    """Per link: mean and peak ``vcount`` over its instants, mean of per-instant speeds."""
    return stats.groupBy("link").agg(
        F.avg("vcount").alias("avg_density"),
        F.avg("vspeed").alias("avg_speed"),
        F.max("vcount").alias("max_vehicles"),
    )


LINK_CONGESTION_SQL = f"""
SELECT link, avg(vcount) AS avg_density, avg(vspeed) AS avg_speed, max(vcount) AS max_vehicles
FROM ({LINK_STATS_SQL}) s GROUP BY link
"""


def link_report(stats: DataFrame) -> DataFrame:
    """The congestion of every link, with the records behind it."""
    return stats.groupBy("link").agg(
        F.avg("vcount").alias("avg_density"),
        F.avg("vspeed").alias("avg_speed"),
        F.max("vcount").alias("max_vehicles"),
        F.sum("vcount").alias("total_records"),
    )


LINK_REPORT_SQL = f"""
SELECT link, avg(vcount) AS avg_density, avg(vspeed) AS avg_speed, max(vcount) AS max_vehicles,
       CAST(sum(vcount) AS BIGINT) AS total_records
FROM ({LINK_STATS_SQL}) s GROUP BY link
"""


def avg_speed_per_link(stats: DataFrame) -> DataFrame:
    """Per link: mean of per-instant mean speeds and total records, fastest first.

    NaN sorts first (as the largest value), null last, ties by link with
    null first.
    """
    return (
        stats.groupBy("link")
        .agg(F.avg("vspeed").alias("avg_speed"), F.sum("vcount").alias("total_records"))
        .orderBy(F.col("avg_speed").desc_nulls_last(), F.col("link").asc_nulls_first())
    )


AVG_SPEED_PER_LINK_SQL = f"""
SELECT link, avg(vspeed) AS avg_speed, CAST(sum(vcount) AS BIGINT) AS total_records
FROM ({LINK_STATS_SQL}) s GROUP BY link
ORDER BY avg_speed DESC NULLS LAST, link ASC NULLS FIRST
"""


def top_congested(congestion: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest ``avg_density``, ties by link (null first).

    Sort plus limit plans as a single top-k (TakeOrderedAndProject): each
    partition keeps its best ``k`` rows and only those are merged.
    """
    return congestion.orderBy(
        F.col("avg_density").desc_nulls_last(), F.col("link").asc_nulls_first()
    ).limit(k)


TOP_CONGESTED_LINKS_SQL = f"""
SELECT * FROM ({LINK_CONGESTION_SQL}) c
ORDER BY avg_density DESC NULLS LAST, link ASC NULLS FIRST LIMIT 5
"""


def density_report(top: DataFrame) -> DataFrame:
    """Report form of the top congested links: density and peak count only."""
    return top.select(
        "link",
        F.col("avg_density").alias("avg_vehicle_density"),
        F.col("max_vehicles").alias("max_vehicles_seen"),
    )


TOP_DENSITY_REPORT_SQL = f"""
SELECT link, avg_density AS avg_vehicle_density, max_vehicles AS max_vehicles_seen
FROM ({TOP_CONGESTED_LINKS_SQL}) t
"""

# ---------------------------------------------------------------- per-link speeds


def link_speed_extremes(moving: DataFrame) -> DataFrame:
    return moving.groupBy("link").agg(
        F.min("v").alias("min_speed"),
        F.max("v").alias("max_speed"),
        F.count(F.lit(1)).alias("records"),
    )


LINK_SPEED_EXTREMES_SQL = """
SELECT link, min(v) AS min_speed, max(v) AS max_speed, count(*) AS records
FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY link
"""


def weighted_link_speed(moving: DataFrame) -> DataFrame:
    """Record-weighted, vehicle-weighted and instant-weighted mean speed per link.

    One shuffle on (t, link) computes the per-instant partial sums; the
    per-link rollup then combines those partials, so no row is read twice.
    """
    per_instant = moving.groupBy("link", "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("v").alias("sv"),
        F.sum(F.when(F.col("dn").isNotNull(), F.col("dn") * F.col("v"))).alias("sdv"),
        F.sum("dn").alias("sdn"),
    )
    return per_instant.groupBy("link").agg(
        F.sum("n").alias("records"),
        (F.sum("sv") / F.sum("n")).alias("record_speed"),
        (F.sum("sdv") / F.sum("sdn")).alias("vehicle_speed"),
        F.avg(F.col("sv") / F.col("n")).alias("instant_speed"),
    )


WEIGHTED_LINK_SPEED_SQL = """
WITH m AS (SELECT * FROM trajectories WHERE v > 0 AND NOT isnan(v)),
 i AS (SELECT link, t, avg(v) AS u FROM m GROUP BY link, t),
 r AS (SELECT link, count(*) AS records, avg(v) AS record_speed,
              sum(dn * v) FILTER (WHERE dn IS NOT NULL) / sum(dn) FILTER (WHERE dn IS NOT NULL) AS vehicle_speed
       FROM m GROUP BY link)
SELECT r.link, r.records, r.record_speed, r.vehicle_speed, avg(i.u) AS instant_speed
FROM r JOIN i ON r.link IS NOT DISTINCT FROM i.link
GROUP BY r.link, r.records, r.record_speed, r.vehicle_speed
"""


def platoon_counts(moving: DataFrame) -> DataFrame:
    """Records and represented vehicles (sum of platoon sizes) per (instant, link)."""
    return (
        moving.groupBy("t", "link")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("dn"), F.lit(0)).cast("bigint").alias("vehicles"),
        )
        .select(F.col("t").alias("time"), "link", "records", "vehicles")
    )


PLATOON_COUNTS_SQL = """
SELECT t AS time, link, count(*) AS records, CAST(coalesce(sum(dn), 0) AS BIGINT) AS vehicles
FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY t, link
"""

# ---------------------------------------------------------------- timeline


def timeline(positions: DataFrame) -> DataFrame:
    """Distinct instants of the run (before the moving filter) numbered from 1.

    The distinct instants are bounded by the run length over the time step
    (17,280 for a day at 5 s), not by the data volume, so numbering them in
    one ordered window is cheap; the positions themselves are only reduced
    to distinct ``t`` with a partial aggregate first.
    """
    instants = positions.select("t").where(F.col("t").isNotNull()).distinct()
    return instants.select(
        F.row_number().over(Window.orderBy("t")).cast("bigint").alias("tick"), "t"
    )


TIMELINE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t) AS BIGINT) AS tick, t
FROM (SELECT DISTINCT t FROM trajectories WHERE t IS NOT NULL) d
"""


def moving_per_tick(moving: DataFrame) -> DataFrame:
    """Moving records per instant; instants without any are absent."""
    return moving.groupBy("t").agg(F.count(F.lit(1)).alias("sent_count"))


MOVING_PER_TICK_SQL = """
SELECT t, count(*) AS sent_count FROM trajectories
WHERE v > 0 AND NOT isnan(v) GROUP BY t
"""

# ---------------------------------------------------------------- time buckets


def windowed_link_speed(moving: DataFrame, width: float = 30.0) -> DataFrame:
    """Records and mean speed per link in tumbling windows of simulation time.

    A row at exactly a window's end belongs to the next window.
    """
    w = float(width)
    start = (F.floor(F.col("t") / w) * w).cast("double")
    return (
        moving.withColumn("window_start", start)
        .groupBy("window_start", "link")
        .agg(F.count(F.lit(1)).alias("records"), F.avg("v").alias("avg_speed"))
        .select(
            "window_start",
            (F.col("window_start") + w).alias("window_end"),
            "link",
            "records",
            "avg_speed",
        )
    )


WINDOWED_LINK_SPEED_30S_SQL = """
SELECT ws AS window_start, ws + 30.0 AS window_end, link, count(*) AS records, avg(v) AS avg_speed
FROM (SELECT *, CAST(floor(t / 30.0) * 30.0 AS DOUBLE) AS ws FROM trajectories
      WHERE v > 0 AND NOT isnan(v)) m
GROUP BY ws, link
"""


def windowed_link_speed_range(moving: DataFrame, width: float = 30.0) -> DataFrame:
    """Records and least, greatest and mean speed per link in tumbling windows of simulation time.

    Windows are those of ``windowed_link_speed``; all four aggregates are
    partial, so a link seen at every instant is reduced before the shuffle.
    """
    w = float(width)
    start = (F.floor(F.col("t") / w) * w).cast("double")
    return (
        moving.withColumn("window_start", start)
        .groupBy("window_start", "link")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("v").alias("min_speed"),
            F.max("v").alias("max_speed"),
            F.avg("v").alias("avg_speed"),
        )
        .select(
            "window_start",
            (F.col("window_start") + w).alias("window_end"),
            "link",
            "records",
            "min_speed",
            "max_speed",
            "avg_speed",
        )
    )


LINK_SPEED_RANGE_30S_SQL = """
SELECT ws AS window_start, ws + 30.0 AS window_end, link, count(*) AS records,
       min(v) AS min_speed, max(v) AS max_speed, avg(v) AS avg_speed
FROM (SELECT *, CAST(floor(t / 30.0) * 30.0 AS DOUBLE) AS ws FROM trajectories
      WHERE v > 0 AND NOT isnan(v)) m
GROUP BY ws, link
"""


def hourly_rollup_totals(moving: DataFrame) -> DataFrame:
    """Records and mean speed per (hour, link), per hour and overall, in one pass.

    ``rollup`` evaluates the three grouping levels from one scan; the
    grouping id tells a null-link group apart from an hourly subtotal.
    """
    gid = F.grouping_id("hour", "link")
    return (
        moving.withColumn("hour", hour_of("t"))
        .rollup("hour", "link")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("v").alias("avg_speed"),
            gid.alias("gid"),
        )
        .select(
            F.when(F.col("gid") == 0, "hour_link")
            .when(F.col("gid") == 1, "hour")
            .otherwise("all")
            .alias("level"),
            "hour",
            "link",
            "records",
            "avg_speed",
        )
    )


HOURLY_ROLLUP_TOTALS_SQL = """
WITH m AS (SELECT CAST(floor(t / 3600) AS INTEGER) AS hour, link, v FROM trajectories
           WHERE v > 0 AND NOT isnan(v))
SELECT 'hour_link' AS level, hour, link, count(*) AS records, avg(v) AS avg_speed FROM m GROUP BY hour, link
UNION ALL
SELECT 'hour', hour, NULL, count(*), avg(v) FROM m GROUP BY hour
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(v) FROM m
"""


def speed_histogram(moving: DataFrame, bin_width: float = 2.0, last_bin: int = 20) -> DataFrame:
    """Records per link and speed bin; the last bin holds every faster row."""
    b = F.least(F.floor(F.col("v") / bin_width), F.lit(last_bin)).cast("int")
    return moving.groupBy("link", b.alias("bin")).agg(F.count(F.lit(1)).alias("records"))


SPEED_HISTOGRAM_PER_LINK_SQL = """
SELECT link, CAST(least(floor(v / 2), 20) AS INTEGER) AS bin, count(*) AS records
FROM trajectories WHERE v > 0 AND NOT isnan(v) GROUP BY 1, 2
"""

# ---------------------------------------------------------------- distinct and quantiles


def distinct_vehicles_per_link(moving: DataFrame) -> DataFrame:
    """Exact distinct vehicles per (hour, link), for links that are not null.

    Planned as a two-level aggregate: (hour, link, name) is made distinct
    first, partially on the map side, then counted per (hour, link).
    """
    return (
        moving.where(F.col("link").isNotNull())
        .select(hour_of("t").alias("hour"), "link", "name")
        .groupBy("hour", "link")
        .agg(F.countDistinct("name").alias("vehicles"))
    )


DISTINCT_VEHICLES_PER_LINK_SQL = """
SELECT CAST(floor(t / 3600) AS INTEGER) AS hour, link, count(DISTINCT name) AS vehicles
FROM trajectories WHERE v > 0 AND NOT isnan(v) AND link IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_vehicles_per_link(moving: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per (hour, link).

    Fixed-size sketches merge on the map side, so memory per group stays
    bounded however many vehicles pass a link. 2 ** ``lg_k`` registers keep the
    estimate within a few percent; small groups are counted nearly exactly.
    """
    return (
        moving.where(F.col("link").isNotNull())
        .groupBy(hour_of("t").alias("hour"), "link")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("name", F.lit(lg_k))).cast("double").alias("vehicles_estimate"))
    )


def speed_quantiles(moving: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact record count and approximate median and 85th percentile of speed per link.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = F.percentile_approx("v", [0.5, 0.85], accuracy)
    return (
        moving.groupBy("link")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("link", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p85"))
    )
