"""Operators over the statistics revision log written by streaming runs.

An update-mode stream emits the running value of every (time, link) group a
micro-batch touches, and the log appends each emission with its
``batch_id``. The current value of a statistic is therefore its revision
with the highest ``batch_id`` within its run. Compaction is a grouped
``max_by``, a partial aggregate: a key revised in many batches, or a link
present at every instant, is reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators import linkstats

STAT_KEY = ["run_id", "time", "link"]
LOG_KEY = ["run_id", "batch_id", "time", "link"]


def _latest_copy(*cols: str) -> F.Column:
    """The greatest of ``cols`` as a struct: highest batch, then largest count, then a non-null speed.

    Copies of one batch normally agree; when they do not, this still picks
    one of them deterministically.
    """
    return F.max(F.struct(*cols))


def compact_stats_log(log: DataFrame) -> DataFrame:
    """Newest revision per (run_id, time, link); null time or link is a key value like any other."""
    newest = _latest_copy("batch_id", "vcount", "vspeed")
    return log.groupBy(*STAT_KEY).agg(newest.alias("r")).select(
        *STAT_KEY, F.col("r.vcount").alias("vcount"), F.col("r.vspeed").alias("vspeed"), F.col("r.batch_id").alias("batch_id")
    )


COMPACT_STATS_LOG_SQL = """
SELECT run_id, time, link, vcount, vspeed, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, time, link
                               ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST) AS rn
  FROM stats_revisions) r
WHERE rn = 1
"""


def dedup_log_keys(log: DataFrame) -> DataFrame:
    """One row per (run_id, batch_id, time, link); retried copies agree, so any copy stands."""
    return log.groupBy(*LOG_KEY).agg(_latest_copy("vcount", "vspeed").alias("r")).select(
        *LOG_KEY, F.col("r.vcount").alias("vcount"), F.col("r.vspeed").alias("vspeed")
    )


IDEMPOTENT_STATS_LOG_SQL = """
SELECT run_id, batch_id, time, link, vcount, vspeed FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, batch_id, time, link
                               ORDER BY vcount DESC, vspeed DESC NULLS LAST) AS rn
  FROM stats_revisions) r
WHERE rn = 1
"""


def congestion_from_log(log: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` links by mean count over the compacted statistics of all runs."""
    return linkstats.top_congested(linkstats.link_congestion(compact_stats_log(log)), k)


CONGESTION_FROM_STATS_LOG_SQL = f"""
SELECT link, avg(vcount) AS avg_density, avg(vspeed) AS avg_speed, max(vcount) AS max_vehicles
FROM ({COMPACT_STATS_LOG_SQL}) c GROUP BY link
ORDER BY avg_density DESC, link ASC NULLS FIRST LIMIT 5
"""


def avg_speed_from_log(log: DataFrame) -> DataFrame:
    """Mean of current per-instant speeds and total current records per link, fastest first."""
    return linkstats.avg_speed_per_link(compact_stats_log(log))


AVG_SPEED_FROM_STATS_LOG_SQL = f"""
SELECT link, avg(vspeed) AS avg_speed, CAST(sum(vcount) AS BIGINT) AS total_records
FROM ({COMPACT_STATS_LOG_SQL}) c GROUP BY link
ORDER BY avg_speed DESC NULLS LAST, link ASC NULLS FIRST
"""


def congestion_from_raw_log(log: DataFrame) -> DataFrame:
    """The rollup read straight off the log: every revision and retried copy counts as a statistic."""
    return linkstats.link_report(log)


CONGESTION_FROM_RAW_LOG_SQL = """
SELECT link, avg(vcount) AS avg_density, avg(vspeed) AS avg_speed, max(vcount) AS max_vehicles,
       CAST(sum(vcount) AS BIGINT) AS total_records
FROM stats_revisions GROUP BY link
"""


def current_stats(log: DataFrame) -> DataFrame:
    """Compacted statistics without run and batch ids, in the stored-statistics shape."""
    return compact_stats_log(log).select("time", "link", "vcount", "vspeed")


LATEST_STATS_SQL = f"""
SELECT time, link, vcount, vspeed FROM ({COMPACT_STATS_LOG_SQL}) c
ORDER BY time DESC NULLS LAST, link ASC NULLS FIRST, vcount ASC NULLS FIRST, vspeed ASC NULLS FIRST
LIMIT 100
"""


def revision_overcount(log: DataFrame) -> DataFrame:
    """Per link: records in the raw log against current records, with revised keys and retried rows.

    Three grouped levels, each smaller than the last: log key (run, batch,
    time, link) folds retried copies; statistic key (run, time, link) picks
    the current revision; link sums up.
    """
    per_batch = log.groupBy(*LOG_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("vcount").alias("raw"), F.max("vcount").alias("vcount")
    )
    per_key = per_batch.groupBy(*STAT_KEY).agg(
        F.sum("raw").alias("raw"),
        F.max_by("vcount", "batch_id").alias("current"),
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.col("rows") - 1).alias("retried"),
    )
    return per_key.groupBy("link").agg(
        F.sum("raw").cast("bigint").alias("raw_records"),
        F.sum("current").cast("bigint").alias("current_records"),
        (F.sum("raw") - F.sum("current")).cast("bigint").alias("overcount"),
        F.count(F.when(F.col("batches") > 1, 1)).alias("revised_keys"),
        F.sum("retried").cast("bigint").alias("retried_rows"),
    )


REVISION_OVERCOUNT_SQL = f"""
WITH c AS ({COMPACT_STATS_LOG_SQL}),
 raw AS (SELECT link, CAST(sum(vcount) AS BIGINT) AS raw_records FROM stats_revisions GROUP BY link),
 cur AS (SELECT link, CAST(sum(vcount) AS BIGINT) AS current_records FROM c GROUP BY link),
 rev AS (SELECT link, count(*) FILTER (WHERE nb > 1) AS revised_keys FROM (
           SELECT run_id, time, link, count(DISTINCT batch_id) AS nb FROM stats_revisions GROUP BY 1, 2, 3) k GROUP BY link),
 ret AS (SELECT link, CAST(sum(n - 1) AS BIGINT) AS retried_rows FROM (
           SELECT run_id, batch_id, time, link, count(*) AS n FROM stats_revisions GROUP BY 1, 2, 3, 4) b GROUP BY link)
SELECT raw.link, raw_records, current_records, raw_records - current_records AS overcount, revised_keys, retried_rows
FROM raw JOIN cur ON raw.link IS NOT DISTINCT FROM cur.link
 JOIN rev ON raw.link IS NOT DISTINCT FROM rev.link
 JOIN ret ON raw.link IS NOT DISTINCT FROM ret.link
"""


def stats_log_run_summary(log: DataFrame) -> DataFrame:
    """Per run: batches, rows, keys, revised keys, retried batches, garbage rows, time span."""
    per_batch = log.groupBy(*LOG_KEY).agg(F.count(F.lit(1)).alias("rows"))
    keys = (
        per_batch.groupBy(*STAT_KEY)
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("batches") > 1, 1)).alias("revised_keys"),
            F.sum("rows").cast("bigint").alias("log_rows"),
            F.coalesce(F.sum(F.when(F.col("time").isNull() & F.col("link").isNull(), F.col("rows"))), F.lit(0))
            .cast("bigint")
            .alias("null_key_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    batches = (
        per_batch.groupBy("run_id", "batch_id")
        .agg(F.max("rows").alias("most"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("batches"), F.count(F.when(F.col("most") > 1, 1)).alias("retried_batches"))
    )
    return keys.join(batches, "run_id").select(
        "run_id", "batches", "log_rows", "keys", "revised_keys", "retried_batches", "null_key_rows", "first_time", "last_time"
    )


STATS_LOG_RUN_SUMMARY_SQL = """
WITH b AS (SELECT run_id, batch_id, time, link, count(*) AS n FROM stats_revisions GROUP BY 1, 2, 3, 4),
 k AS (SELECT run_id, time, link, count(*) AS nb FROM b GROUP BY 1, 2, 3),
 r AS (SELECT run_id, count(DISTINCT batch_id) AS batches, count(*) AS log_rows,
              count(*) FILTER (WHERE time IS NULL AND link IS NULL) AS null_key_rows,
              min(time) AS first_time, max(time) AS last_time FROM stats_revisions GROUP BY run_id),
 kk AS (SELECT run_id, count(*) AS keys, count(*) FILTER (WHERE nb > 1) AS revised_keys FROM k GROUP BY run_id),
 rb AS (SELECT run_id, count(DISTINCT batch_id) FILTER (WHERE n > 1) AS retried_batches FROM b GROUP BY run_id)
SELECT r.run_id, batches, log_rows, keys, revised_keys, retried_batches, null_key_rows, first_time, last_time
FROM r JOIN kk USING (run_id) JOIN rb USING (run_id)
"""


def revision_changes(log: DataFrame) -> DataFrame:
    """Per statistic (run_id, time, link): its first and last revision and how count and speed moved.

    Retried copies of one batch are folded first (as the idempotent upsert
    does), so ``revisions`` counts distinct batches. Both levels are partial
    aggregates, so a key written many times (a retried batch, or the null
    key of garbage rows) is folded on the map side before each shuffle.
    """
    copies = dedup_log_keys(log)
    # min_by/max_by keep fixed-width buffers, so this level stays a hash aggregate.
    first = {c: F.min_by(c, "batch_id") for c in ("vcount", "vspeed")}
    last = {c: F.max_by(c, "batch_id") for c in ("vcount", "vspeed")}
    return copies.groupBy(*STAT_KEY).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        first["vcount"].alias("first_vcount"),
        last["vcount"].alias("last_vcount"),
        (last["vcount"] - first["vcount"]).alias("vcount_change"),
        first["vspeed"].alias("first_vspeed"),
        last["vspeed"].alias("last_vspeed"),
        (last["vspeed"] - first["vspeed"]).alias("vspeed_change"),
    )


REVISION_CHANGES_SQL = f"""
WITH d AS ({IDEMPOTENT_STATS_LOG_SQL}),
 o AS (SELECT *, row_number() OVER (PARTITION BY run_id, time, link ORDER BY batch_id) AS ra,
                 row_number() OVER (PARTITION BY run_id, time, link ORDER BY batch_id DESC) AS rd FROM d)
SELECT run_id, time, link, count(*) AS revisions, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       max(vcount) FILTER (WHERE ra = 1) AS first_vcount, max(vcount) FILTER (WHERE rd = 1) AS last_vcount,
       max(vcount) FILTER (WHERE rd = 1) - max(vcount) FILTER (WHERE ra = 1) AS vcount_change,
       max(vspeed) FILTER (WHERE ra = 1) AS first_vspeed, max(vspeed) FILTER (WHERE rd = 1) AS last_vspeed,
       max(vspeed) FILTER (WHERE rd = 1) - max(vspeed) FILTER (WHERE ra = 1) AS vspeed_change
FROM o GROUP BY run_id, time, link
"""


def congestion_across_runs(log: DataFrame, top: int = 5) -> DataFrame:
    """Each link's congestion over repeated simulation runs, to tell lasting bottlenecks from chance.

    A run's density of a link is the mean current ``vcount`` over its instants. Per
    link: the runs that have it, the mean, least and greatest density over them
    (each run weighing equally), and in how many the link is among the ``top``
    densest, ties by name. Rows without a link are left out.
    """
    current = (
        log.where(F.col("link").isNotNull())
        .groupBy(*STAT_KEY)
        .agg(F.max(F.struct("batch_id", "vcount")).alias("r"))
    )
    per_run = current.groupBy("run_id", "link").agg(F.avg("r.vcount").alias("density"))
    # a run has one row per link here, so its window is bounded by the road network
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("density"), "link"))
    return per_run.withColumn("rank", rank).groupBy("link").agg(
        F.count("*").alias("runs"),
        F.avg("density").alias("avg_density"),
        F.min("density").alias("min_density"),
        F.max("density").alias("max_density"),
        F.count_if(F.col("rank") <= top).alias("top_runs"),
    )


CONGESTION_ACROSS_RUNS_SQL = """
WITH current AS (
  SELECT run_id, time, link, vcount FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, time, link ORDER BY batch_id DESC, vcount DESC) AS rn
    FROM replica_stats_log WHERE link IS NOT NULL) r WHERE rn = 1),
 per_run AS (SELECT run_id, link, avg(vcount) AS density FROM current GROUP BY run_id, link),
 ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY density DESC, link) AS k FROM per_run)
SELECT link, count(*) AS runs, avg(density) AS avg_density, min(density) AS min_density,
       max(density) AS max_density, CAST(count(*) FILTER (WHERE k <= 5) AS BIGINT) AS top_runs
FROM ranked GROUP BY link
"""
