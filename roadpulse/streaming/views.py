"""Stateful views kept current from the position stream.

Each view is a ``foreachBatch`` query whose batch logic is idempotent, so
a micro-batch replayed after a restart leaves its table as one clean run
would: the vehicle-state and alert tables are merged per hash bucket, the
window sink appends under the checkpoint's exactly-once file log, and the
heavy-link summary is versioned by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import messages
from roadpulse.session import bounded_broadcast
from roadpulse.sources import stores
from roadpulse.streaming.pipeline import link_stats_stream


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# ---------------------------------------------------------------- vehicle state

STATE_COLUMNS = ["name", "t", "link", "x", "v", "partition", "offset"]


def _latest_per_vehicle(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.struct("t", "partition", "offset"))
    return rows.groupBy("name").agg(best.alias("s")).select("name", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def start_vehicle_state(messages_stream: DataFrame, path: str, checkpoint: str, buckets: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Upsert each vehicle's latest decoded position (greatest t, then partition and offset) into ``path``."""
    decoded = messages.decode_positions(messages_stream, fields=["name", "t", "link", "x", "v"]).where(
        F.col("name").isNotNull() & F.col("t").isNotNull() & ~F.isnan("t")
    )

    def merge(old, new):
        rows = new if old is None else old.unionByName(new)
        return _latest_per_vehicle(rows.drop("bucket")).withColumn("bucket", F.pmod(F.xxhash64("name"), F.lit(buckets)))

    def write_batch(batch: DataFrame, _: int) -> None:
        updates = _latest_per_vehicle(batch.select(*STATE_COLUMNS))
        stores.upsert_bucketed(batch.sparkSession, updates, path, ["name"], merge, buckets)

    w = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_vehicle_state(spark: SparkSession, path: str) -> DataFrame:
    schema = "name STRING, t DOUBLE, link STRING, x DOUBLE, v DOUBLE, partition INT, offset BIGINT, bucket INT"
    return spark.read.schema(schema).parquet(path).select(*STATE_COLUMNS)


# ---------------------------------------------------------------- speed-drop alerts


def start_speed_alerts(
    messages_stream: DataFrame,
    road_links: DataFrame,
    path: str,
    checkpoint: str,
    ratio: float = 0.25,
    min_count: int = 3,
    buckets: int = 64,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``path`` equal to the current (time, link) statistics whose speed is below ``ratio`` x free flow.

    The update-mode aggregate emits every group a batch revises; each is
    re-judged. An alert cleared by later rows stays as a row with ``alert``
    false, which ``read_alerts`` leaves out.
    """
    stats = link_stats_stream(messages.decode_positions(messages_stream, keep_key=False, fields=["t", "link", "v"]))
    net = bounded_broadcast(road_links.select("link", "free_flow_speed").where(F.col("link").isNotNull()))

    def merge(old, new):
        if old is None:
            return new.where("alert")
        # a group whose time is null is a group like any other
        same = F.col("old.time").eqNullSafe(F.col("new.time")) & F.col("old.link").eqNullSafe(F.col("new.link"))
        cleared = new.where("not alert").alias("new").join(old.alias("old"), same, "left_semi").select(*new.columns)
        kept = old.alias("old").join(new.alias("new"), same, "left_anti").select(*new.columns)
        return kept.unionByName(new.where("alert")).unionByName(cleared)

    def write_batch(batch: DataFrame, _: int) -> None:
        judged = batch.join(net, "link", "left").select(
            "time",
            "link",
            "vcount",
            "vspeed",
            "free_flow_speed",
            F.coalesce(
                (F.col("vcount") >= min_count) & (F.col("vspeed") < F.lit(ratio) * F.col("free_flow_speed")) & ~F.isnan("vspeed"),
                F.lit(False),
            ).alias("alert"),
        )
        stores.upsert_bucketed(batch.sparkSession, judged, path, ["time", "link"], merge, buckets)

    w = stats.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    if not stores.path_exists(spark, path):
        return spark.createDataFrame([], "time DOUBLE, link STRING, vcount BIGINT, vspeed DOUBLE, free_flow_speed DOUBLE")
    schema = "time DOUBLE, link STRING, vcount BIGINT, vspeed DOUBLE, free_flow_speed DOUBLE, alert BOOLEAN, bucket INT"
    return spark.read.schema(schema).parquet(path).where("alert").drop("alert", "bucket")


# ---------------------------------------------------------------- windowed speeds with a watermark


# Messages reach the topic up to half an hour after the instant they describe.
LATENESS = "31 minutes"

# A time in seconds, beyond any run, that ends a topic.
END_OF_TIME = 1e11


def end_message(spark: SparkSession) -> DataFrame:
    """A message to publish once a topic gets no more: it moves the watermark past all windows."""
    return spark.range(1).select(F.encode(F.lit(f'{{"t":{END_OF_TIME}}}'), "utf-8").alias("value"))


def windowed_speed_stream(decoded: DataFrame, width: str = "30 seconds", delay: str = LATENESS) -> DataFrame:
    """Records and mean speed per link in tumbling windows of simulation time, with a watermark.

    Simulation seconds are mapped to event time with ``timestamp_seconds``.
    Rows older than the watermark (``delay`` behind the latest time seen)
    are dropped, and a window's state is evicted once the watermark passes
    its end, which is also when append mode emits it. The last windows of a topic
    stay open until later messages, or an ``end_message``, arrive. Rows whose ``t``
    is null, NaN or beyond ``END_OF_TIME`` belong to no window.
    """
    ok = decoded.where(F.abs("t") <= END_OF_TIME)
    timed = ok.withColumn("event_time", F.timestamp_seconds("t")).withWatermark("event_time", delay)
    agg = timed.groupBy(F.window("event_time", width).alias("w"), "link").agg(
        F.count(F.lit(1)).alias("records"), F.avg("v").alias("avg_speed")
    )
    return agg.select(
        (F.unix_micros(F.col("w.start")).cast("double") / 1e6).alias("window_start"),
        (F.unix_micros(F.col("w.end")).cast("double") / 1e6).alias("window_end"),
        "link",
        "records",
        "avg_speed",
    )


def start_windowed_speed(messages_stream: DataFrame, path: str, checkpoint: str, delay: str = LATENESS, trigger: dict | None = None) -> StreamingQuery:
    decoded = messages.decode_positions(messages_stream, keep_key=False, fields=["t", "link", "v"])
    w = (
        windowed_speed_stream(decoded, delay=delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(w, trigger).start()


# ---------------------------------------------------------------- heavy links with bounded memory


def _merge_summary(summary: DataFrame, k: int) -> DataFrame:
    """Misra-Gries reduction to at most ``k`` counters: subtract the (k+1)-th largest count, keep positives."""
    kth = summary.orderBy(F.col("n").desc()).limit(k + 1).agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("d")).first()
    if kth["c"] <= k:
        return summary
    return summary.select("link", (F.col("n") - F.lit(kth["d"])).alias("n")).where(F.col("n") > 0)


def start_heavy_links(messages_stream: DataFrame, path: str, checkpoint: str, k: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Keep a Misra-Gries summary of link counts with at most ``k`` counters, one version per batch.

    A batch's exact per-link counts (a partial aggregate) are added to the
    previous summary and reduced back to ``k`` counters; each estimate is at
    most N / (k + 1) below the true count, N being the rows seen.
    """
    decoded = messages.decode_positions(messages_stream, keep_key=False, fields=["link"]).where(F.col("link").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("link").agg(F.count(F.lit(1)).alias("n")).persist()
        seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        prev_n, prev = 0, None
        if stores.path_exists(spark, path):
            versions = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
            last = versions.agg(F.max("batch_id")).first()[0]
            if last is not None:
                prev = versions.where(F.col("batch_id") == last).select("link", "n", "total")
                prev_n = prev.agg(F.max("total")).first()[0] or 0
        merged = counts if prev is None else prev.select("link", "n").unionByName(counts)
        merged = merged.groupBy("link").agg(F.sum("n").alias("n"))
        reduced = _merge_summary(merged, k).withColumn("total", F.lit(prev_n + seen).cast("bigint"))
        out = reduced.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        counts.unpersist()

    w = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def heavy_links(spark: SparkSession, path: str, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Links whose estimated share reaches ``share`` less the summary's error bound, from the newest summary."""
    s = spark.read.schema("link STRING, n BIGINT, total BIGINT, batch_id BIGINT").parquet(path)
    last = s.agg(F.max("batch_id")).first()[0]
    cur = s.where(F.col("batch_id") == last)
    bound = F.col("total") * F.lit(share) - F.col("total") / F.lit(k + 1)
    return cur.where(F.col("n") >= bound).select("link", F.col("n").alias("estimated_records"))
