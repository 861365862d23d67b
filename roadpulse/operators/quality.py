"""Data-quality operators for the trajectory export: repeats, domains, nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.session import bounded_broadcast


def _copies_together(positions: DataFrame) -> DataFrame:
    """The rows dealt out so that equal ones meet in one task, before anything is grouped.

    Few rows are copies, so grouping where the rows are read would keep nearly all of a
    task's input in memory and save next to nothing. Numbers with a fraction are left out of the key, as grouping
    takes them in another form (one zero, one NaN) and would deal the rows out once more.
    """
    return positions.repartition(*[f.name for f in schemas.POSITION.fields if not isinstance(f.dataType, T.DoubleType)])


def dedup_trajectories(positions: DataFrame) -> DataFrame:
    """One row per distinct row over all nine columns (null equals null, NaN equals NaN)."""
    return _copies_together(positions).distinct()


DEDUP_TRAJECTORIES_SQL = "SELECT DISTINCT name, dn, orig, dest, t, link, x, s, v FROM trajectories"

VALIDATION_STATUSES = ("null_link", "unknown_link", "bad_speed", "bad_position", "ok")


def validate_trajectories(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Every row with its first failing check, or ``ok``; keeps all columns plus ``status``.

    The network is joined by exact link name (a left join against a
    size-checked broadcast), so each row is classified where it lies.
    """
    net = bounded_broadcast(
        road_links.where(F.col("link").isNotNull()).select("link", F.col("length").alias("_length"), F.lit(True).alias("_road"))
    )
    j = positions.join(net, "link", "left")
    road = F.coalesce(F.col("_road"), F.lit(False))
    marker = F.col("link").isin(*schemas.MARKERS)
    v, x = F.col("v"), F.col("x")
    bad_speed = v.isNull() | F.isnan(v) | (road & (v < 0)) | (marker & (v != -1))
    bad_position = road & (x.isNull() | (x < 0) | (x > F.col("_length")))
    status = (
        F.when(F.col("link").isNull(), "null_link")
        .when(~marker & ~road, "unknown_link")
        .when(bad_speed, "bad_speed")
        .when(bad_position, "bad_position")
        .otherwise("ok")
    )
    return j.select(*schemas.POSITION_COLUMNS, status.alias("status"))


VALIDATE_TRAJECTORIES_SQL = """
SELECT p.name, p.t, p.link,
  CASE WHEN p.link IS NULL THEN 'null_link'
       WHEN p.link NOT IN ('waiting_at_origin_node', 'trip_end') AND r.link IS NULL THEN 'unknown_link'
       WHEN v IS NULL OR isnan(v) OR (r.link IS NOT NULL AND v < 0)
            OR (p.link IN ('waiting_at_origin_node', 'trip_end') AND v <> -1) THEN 'bad_speed'
       WHEN r.link IS NOT NULL AND (x IS NULL OR x < 0 OR x > r.length) THEN 'bad_position'
       ELSE 'ok' END AS status
FROM trajectories p LEFT JOIN road_links r ON p.link = r.link
"""


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write ``ok`` rows (position columns) to the clean table and the rest, with status, to quarantine."""
    validated.where(F.col("status") == "ok").select(*schemas.POSITION_COLUMNS).write.mode("overwrite").format(fmt).save(clean_path)
    validated.where(F.col("status") != "ok").write.mode("overwrite").format(fmt).save(quarantine_path)


def trajectory_quality_report(positions: DataFrame) -> DataFrame:
    """Null and NaN counts per column, plus a ``*`` row counting rows beyond their first copy.

    The per-column counts are one global aggregate (partial per task, a
    single row merged); the repeat count groups rows by all columns, which
    is the one shuffle of the report.
    """
    aggs = []
    for f in schemas.POSITION.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.DoubleType):
            aggs.append(F.count(F.when(F.isnan(f.name), 1)).alias(f"{f.name}__nans"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__nans"))
    counts = positions.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__nulls`, `{c}__nans`" for c in schemas.POSITION_COLUMNS)
    per_column = counts.selectExpr(f"stack({len(schemas.POSITION_COLUMNS)}, {pairs}) AS (column, nulls, nans)")
    repeats = (
        _copies_together(positions).groupBy(*schemas.POSITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("nulls"))
        .select(F.lit("*").alias("column"), "nulls", F.lit(0).cast("bigint").alias("nans"))
    )
    return per_column.unionByName(repeats)


TRAJECTORY_QUALITY_REPORT_SQL = """
SELECT 'name' AS "column", count(*) FILTER (WHERE name IS NULL) AS nulls, 0::BIGINT AS nans FROM trajectories
UNION ALL SELECT 'dn', count(*) FILTER (WHERE dn IS NULL), 0 FROM trajectories
UNION ALL SELECT 'orig', count(*) FILTER (WHERE orig IS NULL), 0 FROM trajectories
UNION ALL SELECT 'dest', count(*) FILTER (WHERE dest IS NULL), 0 FROM trajectories
UNION ALL SELECT 't', count(*) FILTER (WHERE t IS NULL), count(*) FILTER (WHERE isnan(t)) FROM trajectories
UNION ALL SELECT 'link', count(*) FILTER (WHERE link IS NULL), 0 FROM trajectories
UNION ALL SELECT 'x', count(*) FILTER (WHERE x IS NULL), count(*) FILTER (WHERE isnan(x)) FROM trajectories
UNION ALL SELECT 's', count(*) FILTER (WHERE s IS NULL), count(*) FILTER (WHERE isnan(s)) FROM trajectories
UNION ALL SELECT 'v', count(*) FILTER (WHERE v IS NULL), count(*) FILTER (WHERE isnan(v)) FROM trajectories
UNION ALL SELECT '*', (SELECT count(*) FROM trajectories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trajectories)), 0
"""
