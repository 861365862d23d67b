"""Tables that a stream keeps current over everything it has read so far.

Each batch is merged into a stored state by a rule that gives the same state for
any order of rows and any split into batches, and for a batch merged twice. So a
batch repeated after a restart does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.errors import NotFoundError
from roadpulse.operators import linkstats, messages
from roadpulse.operators.statslog import STAT_KEY, compact_stats_log
from roadpulse.sources import stores
from roadpulse.streaming.topic import FILES_PER_TRIGGER, stream_path

# ---------------------------------------------------------------- most congested links

REVISION = "run_id BIGINT, time DOUBLE, link STRING, vcount BIGINT, vspeed DOUBLE, batch_id BIGINT, bucket INT"
CONGESTION = "link STRING, avg_density DOUBLE, avg_speed DOUBLE, max_vehicles BIGINT"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Rows of a statistics log as they are written."""
    reader = spark.readStream.schema(schemas.STATS_LOG).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def start_top_congested(log_stream: DataFrame, root: str, k: int = 5, buckets: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Keep a ranking of the ``k`` most congested links under ``root``, replaced after every batch.

    The current revision of every statistic is stored by link. A batch rewrites the
    buckets of its links, sums up only those, and ranks the links' totals, so its
    cost does not grow with the links that it leaves alone.
    """
    revisions, links, ranking = f"{root}/revisions", f"{root}/links", f"{root}/ranking"

    def newest(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = compact_stats_log(new if old is None else old.unionByName(new))
        return rows.withColumn("bucket", stores.bucket_of(["link"], buckets))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        updates = batch.select(*STAT_KEY, "vcount", "vspeed", "batch_id")
        stores.upsert_bucketed(spark, updates, revisions, ["link"], newest, buckets)
        touched = F.broadcast(updates.select(stores.bucket_of(["link"], buckets).alias("bucket")).distinct())
        current = spark.read.schema(REVISION).parquet(revisions).join(touched, "bucket", "left_semi")
        stores.upsert_bucketed(spark, linkstats.link_congestion(current), links, ["link"], lambda _, new: new, buckets)
        top = linkstats.top_congested(spark.read.schema(CONGESTION).parquet(links), k)
        # a version is one file in a folder of its own, so readers see the old ranking or the new one
        top.coalesce(1).write.mode("overwrite").parquet(f"{ranking}/version={batch_id}")

    w = log_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_top_congested(spark: SparkSession, root: str) -> DataFrame:
    """The newest ranking, densest link first; raises ``NotFoundError`` while there are no statistics."""
    if not stores.path_exists(spark, f"{root}/ranking"):
        raise NotFoundError("no statistics found")
    versions = spark.read.schema(f"{CONGESTION}, version BIGINT").parquet(f"{root}/ranking")
    last = versions.agg(F.max("version")).first()[0]
    top = versions.where(F.col("version") == last).drop("version")
    return top.orderBy(F.col("avg_density").desc_nulls_last(), F.col("link").asc_nulls_first())


# ---------------------------------------------------------------- silences of vehicles

SPELL = "name STRING, first STRUCT<t: DOUBLE, partition: INT, offset: BIGINT, link: STRING>, last STRUCT<t: DOUBLE, partition: INT, offset: BIGINT, link: STRING>"
SILENCE_STATE = f"{SPELL}, next STRUCT<t: DOUBLE, partition: INT, offset: BIGINT, link: STRING>, bucket INT"


def _joined_spells(spells: DataFrame, threshold: float) -> DataFrame:
    """Merge a vehicle's spells of steady reports that lie at most ``threshold`` seconds apart.

    Returns name, first and last report of each merged spell, and the first report
    of the ``next`` one. Of reports with the same time, the one sent first counts.
    """
    in_order = Window.partitionBy("name").orderBy("first")
    before = F.max("last.t").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first.t") - before > threshold, F.lit(True))
    numbered = spells.withColumn("apart", apart).withColumn("spell", F.sum(F.col("apart").cast("int")).over(in_order))
    # the latest time, and among its copies the one sent first
    latest = F.struct(F.col("last.t"), -F.col("last.partition"), -F.col("last.offset"))
    merged = numbered.groupBy("name", "spell").agg(F.min("first").alias("first"), F.max_by("last", latest).alias("last"))
    return merged.select("name", "first", "last", F.lead("first").over(Window.partitionBy("name").orderBy("spell")).alias("next"))


def start_silences(
    messages_stream: DataFrame, path: str, checkpoint: str, threshold: float = 10.0, buckets: int = 64, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the silences between each vehicle's reports in ``path``: gaps of over ``threshold`` seconds.

    Only moving vehicles report, so a vehicle that falls silent stands. What is
    stored is the first and last report of each steady spell, not the reports: a late
    message can join two spells or start one, but never split one.
    """
    usable = "name IS NOT NULL AND link IS NOT NULL AND abs(t) < double('inf') AND v > 0 AND NOT isnan(v)"
    decoded = messages.decode_positions(messages_stream, fields=["name", "t", "link", "v"]).where(usable)

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if old is None else old.unionByName(new)
        return _joined_spells(rows, threshold).withColumn("bucket", stores.bucket_of(["name"], buckets))

    def write_batch(batch: DataFrame, _: int) -> None:
        # resent copies are folded before the shuffle by vehicle
        sent = F.min(F.struct("partition", "offset", "link")).alias("sent")
        report = F.struct("t", "sent.partition", "sent.offset", "sent.link")
        reports = batch.groupBy("name", "t").agg(sent).select("name", report.alias("first"), report.alias("last"))
        spells = _joined_spells(reports, threshold)
        stores.upsert_bucketed(batch.sparkSession, spells, path, ["name"], merge, buckets)

    w = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """One row per silence: where and when it began and ended, and its length."""
    state = spark.createDataFrame([], SILENCE_STATE)
    if stores.path_exists(spark, path):
        state = spark.read.schema(SILENCE_STATE).parquet(path)
    return state.where("next IS NOT NULL").select(
        "name",
        F.col("last.link").alias("link"),
        F.col("last.t").alias("last_t"),
        F.col("next.link").alias("next_link"),
        F.col("next.t").alias("next_t"),
        (F.col("next.t") - F.col("last.t")).alias("silence"),
    )
