"""Paced replay of a recorded trajectory table as a stream, in time order.

The distinct instants of the whole table (moving or not) are numbered as
ticks; the table of instants is bounded by the run length over the time
step, so it is broadcast behind a size check. The moving rows are prepared
once, in files of their own for each batch of ticks. A batch is then released
by moving its files into the folder that readers watch: that takes no Spark
job, so the pace is the caller's choice. A replay that was stopped goes on with
the first batch that is still to be released, and loses or repeats nothing.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.errors import NotFoundError
from roadpulse.functions.messages import encode_value
from roadpulse.functions.positions import is_moving
from roadpulse.operators import linkstats
from roadpulse.session import bounded_broadcast, saved
from roadpulse.sources.stores import path_exists
from roadpulse.streaming.pipeline import StreamStores, start_stores
from roadpulse.streaming.release import Steps, stage
from roadpulse.streaming.topic import publish, read_topic_stream, stage_messages

log = logging.getLogger(__name__)


def _log_sent(counts: list[tuple[float, int]]) -> None:
    for t, n in counts:
        log.info("t=%s sent=%d", t, n)


def timetable(positions: DataFrame) -> DataFrame:
    """Every instant of a recording: its ``tick``, its ``t`` and the ``count`` of rows that move then.

    It is stored, so the recording is read for it once however often it is used.
    """
    if "t" not in positions.columns:
        raise ValueError("source lacks required column t")
    counts = saved(positions.groupBy("t").agg(F.count_if(is_moving("v")).alias("count")))
    return saved(linkstats.timeline(counts).join(counts, "t"))


def replay(
    spark: SparkSession,
    positions: DataFrame,
    path: str,
    run: str = "replay",
    ticks_per_batch: int = 1,
    interval: float = 1.0,
    batches_per_file: int = 1,
    encode: bool = False,
    topic: str = "traffic.positions",
    report: Callable[[list[tuple[float, int]]], None] | None = _log_sent,
    stop_after: int | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    times: DataFrame | None = None,
    **columns: object,
) -> int:
    """Release the moving rows of ``ticks_per_batch`` instants at a time, one ``interval`` in seconds for each instant.

    Rows go to files in ``path``: position columns with their batch and tick, or, with
    ``encode``, keyless JSON messages of a file topic plus the tick and the constant
    ``columns``. With ``encode`` and ``fmt="kafka"`` they go to the Kafka topic that
    ``options`` reach, and ``path`` holds what is still to be sent. ``report`` receives the
    sent count of every instant of a batch that sent any.

    Every batch takes a file. Where nobody waits for the pace, ``batches_per_file`` saves
    files: so many batches are then released at once.

    ``stop_after`` ends the replay after so many releases. Call it again with the same
    ``path`` and ``run`` to go on; a run that is complete adds nothing. Whoever replays a
    recording several times can pass its ``timetable`` as ``times``, which is else made in
    every call. Returns the number of releases that this call went through.
    """
    if times is None:
        times = timetable(positions)
    moving = linkstats.moving_positions(positions).join(bounded_broadcast(times.select("tick", "t")), "t")
    size = int(ticks_per_batch) * int(batches_per_file)
    batch, step = (F.floor((F.col("tick") - 1) / n).cast("bigint") for n in (int(ticks_per_batch), size))
    sent = times.orderBy("tick").collect()  # one row for each instant
    releases: list[list[tuple[float, int]]] = [[] for _ in range(-(-len(sent) // size))]
    for row in sent:
        if row["count"]:
            releases[(row["tick"] - 1) // size].append((row["t"], row["count"]))
    if encode:
        extra = [F.lit(value).alias(name) for name, value in columns.items()]
        rows = moving.select(encode_value().alias("value"), "tick", *extra, step.alias("step"))
        counts = {k: sum(n for _, n in b) for k, b in enumerate(releases) if b}
        steps = stage_messages(rows, path, topic, run, counts)
    else:
        folder = f"{path}/_staged/{run}"
        stage(moving.select(batch.alias("batch_id"), "tick", *schemas.POSITION_COLUMNS, step.alias("step")), folder)
        steps = Steps(spark, folder, path)

    first = min(steps.left, default=len(releases))
    until = len(releases) if stop_after is None else min(len(releases), first + stop_after)
    due = time.monotonic()
    for k in range(first, until):
        if encode and fmt == "kafka" and k in steps.left:
            publish(spark.read.parquet(*steps.left[k]), None, topic, fmt, options)
        steps.release(k)
        if report is not None and releases[k]:
            report(releases[k])
        due += interval * size
        time.sleep(max(0.0, due - time.monotonic()))
    return max(0, until - first)


def replay_to_stores(
    spark: SparkSession,
    positions: DataFrame,
    root: str,
    interval: float = 1.0,
    batches_per_file: int = 1,
    fmt: str = "parquet",
    publish_options: dict | None = None,
    read_options: dict | None = None,
    store_fmt: str = "parquet",
) -> StreamStores:
    """Replay a recording to a topic while a streaming job reads it into the raw store and the statistics log.

    Messages are parsed once: the statistics follow the raw store while it grows.
    The topic is a folder under ``root``, or with ``fmt="kafka"`` the one that the
    two sets of options reach. The job ends once the last snapshot is stored, and can be
    repeated after a failure; raises ``NotFoundError`` when a store was not written.
    """
    pace = {"interval": interval, "batches_per_file": batches_per_file, "times": timetable(positions)}
    st, topic = StreamStores(f"{root}/stores", store_fmt), f"{root}/topic"
    how = {"encode": True, "fmt": fmt, "options": publish_options} | pace
    replay(spark, positions, topic, stop_after=0, **how)  # a stream can only watch a folder that is there
    source = read_topic_stream(spark, topic, fmt, read_options)
    queries = start_stores(source, st, trigger={"processingTime": "1 second"}, decode_once=True)
    try:
        replay(spark, positions, topic, **how)
        for q in queries:  # in the order in which one store follows the other
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for store in (st.raw, st.log):
        if not path_exists(spark, store):
            raise NotFoundError(f"nothing was stored in {store}")
    return st


def read_replay(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows released by ``replay`` (without ``encode``): batch_id, tick and the position columns."""
    schema = "batch_id BIGINT, tick BIGINT, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POSITION.fields)
    return spark.read.schema(schema).parquet(out_path).select("batch_id", "tick", *schemas.POSITION_COLUMNS)


def read_published(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Messages published by ``replay`` with ``encode``: tick, value, and further ``columns`` such as ``offset BIGINT``."""
    schema = ", ".join(["tick BIGINT", "value BINARY", *columns])
    return spark.read.schema(schema).parquet(path)
