"""Streaming jobs over the stored tables, each run to completion and read back.

Every job treats ``position_messages`` (or the trajectory export, for the
replay) as the topic, runs its Structured Streaming queries with an
available-now trigger in a fresh folder under the session's shared
checkpoint root, and returns the resulting store as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.errors import NotFoundError
from roadpulse.operators import linkstats, messages
from roadpulse.plans.message_jobs import topic_snapshot
from roadpulse.plans.network_jobs import road_links
from roadpulse.plans.trajectory_jobs import positions
from roadpulse.session import bounded_broadcast, new_work_dir, saved
from roadpulse.sources import stores
from roadpulse.sources.tables import table_path
from roadpulse.streaming import archive, live, pipeline, replay, usual, views
from roadpulse.streaming.runner import await_all
from roadpulse.streaming.topic import publish, read_topic_stream

# Instants that the stored replay jobs release in one file. They do not wait between
# instants, and a file for each would cost more than all the rest; with an interval they do both.
TICKS_PER_FILE = 60


def _pace(interval: float) -> dict:
    return {"interval": interval, "batches_per_file": 1 if interval else TICKS_PER_FILE}


def _topic(data_dir: str) -> str:
    return table_path(data_dir, "position_messages")


def _run(spark: SparkSession, data_dir: str, job: str, decode_once: bool = False) -> pipeline.StreamStores:
    return pipeline.run_to_stores(spark, _topic(data_dir), new_work_dir(spark, job), decode_once=decode_once)


def _run_statistics(spark: SparkSession, data_dir: str, job: str) -> pipeline.StreamStores:
    """Only the statistics log, for jobs that do not read the raw store."""
    st = pipeline.StreamStores(new_work_dir(spark, job))
    topic = read_topic_stream(spark, _topic(data_dir))
    decoded = messages.decode_positions(topic, keep_key=False, fields=["t", "link", "v"])
    await_all([pipeline.start_stats_log(pipeline.link_stats_stream(decoded), st)])
    return st


def stream_raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store after streaming every message: decoded rows, unfiltered."""
    st = pipeline.StreamStores(new_work_dir(spark, "raw-sink"))
    topic = read_topic_stream(spark, _topic(data_dir))
    await_all([pipeline.start_raw_sink(messages.decode_positions(topic, keep_key=False), st)])
    return pipeline.raw_rows(spark, st)


def stream_stats_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics revision log of one streaming run: changed groups per micro-batch with batch ids."""
    return stores.read_log(spark, _run_statistics(spark, data_dir, "stats-log").log)


def stream_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current per-instant link statistics read from the revision log (newest revision per key)."""
    return pipeline.current_link_stats(spark, _run_statistics(spark, data_dir, "link-stats"))


def stream_positions_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full streaming job (raw store and statistics log); returns the current statistics."""
    return pipeline.current_link_stats(spark, _run(spark, data_dir, "to-stores", decode_once=True))


def stream_fanout_top_links(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Full streaming run, then the ``k`` most congested links from the current statistics."""
    current = pipeline.current_link_stats(spark, _run(spark, data_dir, "fanout"))
    if current.isEmpty():
        raise NotFoundError("no statistics found")
    return linkstats.top_congested(linkstats.link_congestion(current), k)


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run over the first half of every topic partition, stop, add the rest, resume from the checkpoint."""
    root = new_work_dir(spark, "resume")
    topic = f"{root}/topic"
    msgs = topic_snapshot(spark, data_dir)
    cuts = msgs.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("cut"))
    marked = msgs.join(F.broadcast(cuts), "partition")
    first = marked.where(F.col("offset") <= F.col("cut")).select(*schemas.MESSAGE.fieldNames())
    rest = marked.where(F.col("offset") > F.col("cut")).select(*schemas.MESSAGE.fieldNames())
    first.write.mode("append").parquet(topic)
    pipeline.run_to_stores(spark, topic, f"{root}/stores")
    rest.write.mode("append").parquet(topic)
    st = pipeline.run_to_stores(spark, topic, f"{root}/stores")
    return pipeline.current_link_stats(spark, st)


def stream_replay(spark: SparkSession, data_dir: str, ticks_per_batch: int = 1, interval: float = 0.0) -> DataFrame:
    """Replay the trajectory export as a stream; returns every released row with its batch and tick.

    A recorded day takes as many seconds as it has instants at an ``interval`` of 1; 0 does not wait.
    """
    out = f"{new_work_dir(spark, 'replay')}/out"
    replay.replay(spark, positions(spark, data_dir), out, ticks_per_batch=ticks_per_batch, **_pace(interval))
    return replay.read_replay(spark, out)


def replay_trajectories_to_topic(spark: SparkSession, data_dir: str, interval: float = 0.0) -> DataFrame:
    """Publish the moving trajectory rows as JSON messages, snapshot by snapshot; returns tick and value."""
    topic = f"{new_work_dir(spark, 'publish')}/topic"
    replay.replay(spark, positions(spark, data_dir), topic, encode=True, **_pace(interval))
    return replay.read_published(spark, topic)


def replay_resume_after_stop(spark: SparkSession, data_dir: str, interval: float = 0.0) -> DataFrame:
    """Replay a recording to a lasting topic twice, the first time with a stop midway; returns what each tick sent.

    The rows come from the stored topic: ``run``, ``tick``, ``t``, ``sent_count`` and the first and last offset.
    """
    recording, topic = positions(spark, data_dir), f"{new_work_dir(spark, 'lasting')}/topic"
    pace, times = _pace(interval), replay.timetable(recording)
    midway = times.count() // pace["batches_per_file"] // 2
    for run, stop_after in ((1, midway), (1, None), (2, None)):
        replay.replay(spark, recording, topic, f"run-{run}", encode=True, stop_after=stop_after, times=times, run_id=run, **pace)
    stored = replay.read_published(spark, topic, "partition INT", "offset BIGINT", "run_id INT")
    return sent_per_tick(stored)


def sent_per_tick(stored: DataFrame) -> DataFrame:
    """What each tick of a replayed topic sent. All its messages have one ``t``, so the first one tells it."""
    sent = saved(stored.groupBy(F.col("run_id").alias("run"), "tick").agg(
        F.count(F.lit(1)).alias("sent_count"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    ))
    first = stored.select(F.col("offset").alias("first_offset"), "value").join(bounded_broadcast(sent), "first_offset")
    return first.select("run", "tick", messages.decoded_field("value", "t").alias("t"), "sent_count", "first_offset", "last_offset")


def replay_run_to_link_report(spark: SparkSession, data_dir: str, interval: float = 0.0, store_fmt: str = "parquet") -> DataFrame:
    """Replay the recording through topic, streaming job and stores; report congestion per link from what was stored."""
    st = replay.replay_to_stores(
        spark, positions(spark, data_dir), new_work_dir(spark, "replay-run"), store_fmt=store_fmt, **_pace(interval)
    )
    return linkstats.link_report(pipeline.current_link_stats(spark, st))


def topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish moving rows to a file topic, read it back as a stream (twice, resuming), decode."""
    root = new_work_dir(spark, "roundtrip")
    moving = linkstats.moving_positions(positions(spark, data_dir))
    publish(messages.encode_positions(moving), f"{root}/topic", "traffic.positions")
    sink, ck = f"{root}/decoded", f"{root}/checkpoint"
    for _ in range(2):
        decoded = messages.decode_positions(read_topic_stream(spark, f"{root}/topic"), keep_key=False)
        q = (
            decoded.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ck)
            .trigger(availableNow=True).start()
        )
        await_all([q])
    return stores.read_raw_store(spark, sink)


def stream_vehicle_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of each vehicle's latest decoded position, upserted from the stream."""
    root = new_work_dir(spark, "vehicle-state")
    q = views.start_vehicle_state(read_topic_stream(spark, _topic(data_dir)), f"{root}/state", f"{root}/checkpoint")
    await_all([q])
    return views.read_vehicle_state(spark, f"{root}/state")


def speed_drop_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final alert set: current statistics far below free-flow speed on road links."""
    root = new_work_dir(spark, "alerts")
    q = views.start_speed_alerts(
        read_topic_stream(spark, _topic(data_dir)), road_links(spark, data_dir), f"{root}/alerts", f"{root}/checkpoint"
    )
    await_all([q])
    return views.read_alerts(spark, f"{root}/alerts")


def stream_windowed_speed_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second windows of records and mean speed per link, each written once it closes under a watermark.

    The stored topic is over, so after it has been read an end message closes the last windows.
    """
    root = new_work_dir(spark, "windows")
    end = f"{root}/end"
    publish(views.end_message(spark).limit(0), end, "traffic.positions")
    for last in (False, True):
        if last:
            publish(views.end_message(spark), end, "traffic.positions")
        source = read_topic_stream(spark, _topic(data_dir)).unionByName(read_topic_stream(spark, end))
        await_all([views.start_windowed_speed(source, f"{root}/windows", f"{root}/checkpoint")])
    schema = "window_start DOUBLE, window_end DOUBLE, link STRING, records BIGINT, avg_speed DOUBLE"
    return spark.read.schema(schema).parquet(f"{root}/windows")


def stream_top_congested_live(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most congested links of all runs, ranked anew after every batch of the statistics log."""
    root = new_work_dir(spark, "top-congested")
    log = live.read_log_stream(spark, table_path(data_dir, "replica_stats_log"))
    await_all([live.start_top_congested(log, root, k)])
    return live.read_top_congested(spark, root)


def stream_vehicle_silences(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Gaps of over ``threshold`` seconds between the reports of a vehicle: where vehicles stood still."""
    root = new_work_dir(spark, "silences")
    topic = read_topic_stream(spark, _topic(data_dir))
    await_all([live.start_silences(topic, f"{root}/table", f"{root}/checkpoint", threshold)])
    return live.read_silences(spark, f"{root}/table")


def archive_finished_run(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Stream a run to its stores, archive them by hour, and return the archive's table of contents."""
    folder = new_work_dir(spark, "archive")
    archive.archive_run(spark, _run(spark, data_dir, "finished"), folder, run_id)
    return archive.contents(spark, folder, run_id)


def stream_speed_against_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds of the live feed per hour and link, beside those of the recorded day."""
    root = new_work_dir(spark, "usual")
    topic = read_topic_stream(spark, _topic(data_dir))
    await_all([usual.start_comparison(topic, positions(spark, data_dir), f"{root}/table", f"{root}/checkpoint")])
    return usual.read_comparison(spark, f"{root}/table")


def approx_heavy_links_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links holding about 1% or more of the streamed messages, from a bounded summary."""
    root = new_work_dir(spark, "heavy-links")
    q = views.start_heavy_links(read_topic_stream(spark, _topic(data_dir)), f"{root}/summary", f"{root}/checkpoint")
    await_all([q])
    return views.heavy_links(spark, f"{root}/summary")


# Reference SQL (DuckDB dialect) for the streaming jobs whose final stores are fixed.
_DECODED_SQL = f"""
SELECT "partition", "offset", d_name AS name, d_dn AS dn, d_orig AS orig, d_dest AS dest, d_t AS t,
       d_link AS link, d_x AS x, d_s AS s, d_v AS v FROM ({messages.MESSAGE_FIELDS_SQL}) m
"""

STREAM_RAW_SINK_SQL = f"SELECT name, dn, orig, dest, t, link, x, s, v FROM ({_DECODED_SQL}) d"

STREAM_LINK_STATS_SQL = f"""
SELECT t AS time, link, count(*) AS vcount, avg(v) AS vspeed FROM ({_DECODED_SQL}) d GROUP BY t, link
"""

STREAM_FANOUT_TOP_LINKS_SQL = f"""
SELECT link, avg(vcount) AS avg_density, avg(vspeed) AS avg_speed, max(vcount) AS max_vehicles
FROM ({STREAM_LINK_STATS_SQL}) s GROUP BY link ORDER BY avg_density DESC, link ASC NULLS FIRST LIMIT 5
"""

STREAM_REPLAY_SQL = """
WITH k AS (SELECT row_number() OVER (ORDER BY t) AS tick, t FROM (SELECT DISTINCT t FROM trajectories WHERE t IS NOT NULL) d)
SELECT CAST(tick - 1 AS BIGINT) AS batch_id, CAST(tick AS BIGINT) AS tick,
       name, dn, orig, dest, p.t, link, x, s, v
FROM trajectories p JOIN k ON p.t = k.t WHERE v > 0 AND NOT isnan(v)
"""

REPLAY_RESUME_AFTER_STOP_SQL = f"""
WITH sent AS (SELECT tick, t, count(*) AS n FROM ({STREAM_REPLAY_SQL}) r GROUP BY tick, t),
 runs AS (SELECT run, tick, t, n, sum(n) OVER (ORDER BY run, tick) AS upto FROM sent, (VALUES (1), (2)) v(run))
SELECT run, tick, t, n AS sent_count, CAST(upto - n AS BIGINT) AS first_offset, CAST(upto - 1 AS BIGINT) AS last_offset FROM runs
"""

TOPIC_ROUNDTRIP_SQL = "SELECT name, dn, orig, dest, t, link, x, s, v FROM trajectories WHERE v > 0 AND NOT isnan(v)"

STREAM_VEHICLE_STATE_UPSERT_SQL = f"""
SELECT name, t, link, x, v, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY t DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({_DECODED_SQL}) d WHERE name IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)) r
WHERE rn = 1
"""

SPEED_DROP_ALERTS_STREAM_SQL = f"""
SELECT s.time, s.link, s.vcount, s.vspeed, r.free_flow_speed
FROM ({STREAM_LINK_STATS_SQL}) s JOIN road_links r ON s.link = r.link
WHERE s.vcount >= 3 AND NOT isnan(s.vspeed) AND s.vspeed < 0.25 * r.free_flow_speed
"""

STREAM_WINDOWED_SPEED_SQL = f"""
SELECT floor(t / 30) * 30 AS window_start, floor(t / 30) * 30 + 30 AS window_end, link, count(*) AS records, avg(v) AS avg_speed
FROM ({_DECODED_SQL}) d WHERE abs(t) <= 1e11 GROUP BY 1, 2, 3
"""

STREAM_TOP_CONGESTED_SQL = """
SELECT link, avg(vcount) AS avg_density, avg(vspeed) AS avg_speed, max(vcount) AS max_vehicles FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, time, link
                               ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST) AS rn
  FROM replica_stats_log) r
WHERE rn = 1 GROUP BY link ORDER BY avg_density DESC, link ASC NULLS FIRST LIMIT 5
"""

_HOUR_SQL = "CASE WHEN isfinite({0}) THEN CAST(floor({0} / 3600) AS INTEGER) END"

ARCHIVE_FINISHED_RUN_SQL = f"""
WITH p AS (SELECT *, {_HOUR_SQL.format("t")} AS hour FROM ({_DECODED_SQL}) d),
 s AS (SELECT {_HOUR_SQL.format("time")} AS hour, count(*) AS n FROM ({STREAM_LINK_STATS_SQL}) l GROUP BY 1),
 h AS (SELECT hour, count(*) AS positions, count(DISTINCT link) AS links, min(t) AS first_t, max(t) AS last_t FROM p GROUP BY hour)
SELECT h.hour, positions, n AS statistics, links, CASE WHEN h.hour IS NOT NULL THEN first_t END AS first_t,
       CASE WHEN h.hour IS NOT NULL THEN last_t END AS last_t
FROM h JOIN s ON h.hour IS NOT DISTINCT FROM s.hour
"""

_HOURLY_SPEEDS_SQL = """
SELECT CAST(floor(t / 3600) AS INTEGER) AS hour, link, count(*) AS records, avg(v) AS speed FROM {} p
WHERE link IS NOT NULL AND isfinite(t) AND isfinite(v) AND v > 0 GROUP BY 1, 2
"""

STREAM_SPEED_AGAINST_USUAL_SQL = f"""
SELECT hour, link, l.records AS live_records, l.speed AS live_speed, coalesce(u.records, 0) AS usual_records,
       u.speed AS usual_speed, l.speed / u.speed AS speed_ratio
FROM ({_HOURLY_SPEEDS_SQL.format(f"({_DECODED_SQL})")}) l
LEFT JOIN ({_HOURLY_SPEEDS_SQL.format("trajectories")}) u USING (hour, link)
"""

STREAM_VEHICLE_SILENCES_SQL = f"""
WITH reports AS (
  SELECT name, t, arg_min(link, ("partition", "offset")) AS link FROM ({_DECODED_SQL}) d
  WHERE name IS NOT NULL AND link IS NOT NULL AND isfinite(t) AND v > 0 AND NOT isnan(v) GROUP BY name, t),
 pairs AS (
  SELECT name, link, t AS last_t, lead(link) OVER w AS next_link, lead(t) OVER w AS next_t
  FROM reports WINDOW w AS (PARTITION BY name ORDER BY t))
SELECT *, next_t - last_t AS silence FROM pairs WHERE next_t - last_t > 10
"""
