"""Topic sources and sinks: a folder of message files, or Kafka.

A file topic is a folder of Parquet files holding the Kafka message columns.
Publishing adds files, with offsets from a ledger that the topic keeps;
subscribing is a file stream with a declared schema. Kafka is reached with
the same calls by passing ``fmt="kafka"`` and the connector's options
(``kafka.bootstrap.servers``, ``subscribe`` or ``topic``,
``startingOffsets``); the Spark Kafka connector must be on the classpath.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.session import bounded_broadcast, saved
from roadpulse.streaming.release import Steps, exists, hadoop_path, move, stage

# What one micro-batch takes at most, so that a backlog is worked off in steps.
FILES_PER_TRIGGER = 1_000
OFFSETS_PER_TRIGGER = 50_000_000


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob matching only it."""
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of a topic as a stream, from its earliest data (file topics) or as configured (Kafka)."""
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        return reader.options(**{"maxOffsetsPerTrigger": OFFSETS_PER_TRIGGER} | (options or {})).load()
    reader = reader.schema(schemas.MESSAGE).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    return reader.options(**(options or {})).load(stream_path(path))


def reserve_offsets(spark: SparkSession, path: str, publication: str, count: int, partition: int = 0) -> int:
    """The first of ``count`` offsets of a file topic that belong to ``publication`` alone.

    The topic's ledger has a file for each publication, in order, and the next one starts
    where the last one ends. Whoever asks again for a known publication gets its offsets.
    An entry appears under its number at once or not at all, so of two that ask at a time one
    has to try again. (A local disk cannot tell them apart: publish there one at a time.)
    """
    ledger = f"{path}/_offsets/{partition}"
    jvm = spark.sparkContext._jvm
    while True:
        first = entries = 0
        while exists(spark, f"{ledger}/{entries:010d}"):
            file, fs = hadoop_path(spark, f"{ledger}/{entries:010d}")
            stream = fs.open(file)
            entry = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            if entry["publication"] == publication:
                if entry["count"] != count:
                    raise ValueError(f"{publication} was published with {entry['count']} messages, not {count}")
                return entry["first"]
            first, entries = entry["first"] + entry["count"], entries + 1
        draft = f"{ledger}/.{uuid.uuid4().hex}"
        file, fs = hadoop_path(spark, draft)
        stream = fs.create(file, False)
        stream.write(json.dumps({"publication": publication, "first": first, "count": count}).encode())
        stream.close()
        if move(spark, draft, f"{ledger}/{entries:010d}"):
            return first


def stage_messages(rows: DataFrame, path: str, topic: str, publication: str, counts: dict[int, int]) -> Steps:
    """Prepare ``value`` rows as messages of a file topic, to be released by their ``step``.

    ``counts`` has the number of rows of each step. Offsets follow the steps, without gaps,
    from where the topic's last publication ends. Further columns are stored beside the
    message, and messages of a step are in their order. Rows that lie in one partition for each step and
    carry their ``place`` in it, from 0, need no sorting. A publication that is staged already is not staged again.
    """
    spark, placed = rows.sparkSession, "place" in rows.columns
    more = [c for c in rows.columns if c not in ("value", "step", "place")]
    starts, at = [], reserve_offsets(spark, path, publication, sum(counts.values()))
    for step, count in sorted(counts.items()):
        starts.append((step, at))
        at += count
    folder = f"{path}/_staged/{publication}"
    if not exists(spark, folder):
        first = spark.createDataFrame(starts, "step bigint, first bigint")
        within = F.col("place") if placed else F.row_number().over(Window.partitionBy("step").orderBy(*more, "value")) - 1
        stage(
            rows.join(bounded_broadcast(first), "step").select(
                F.lit(None).cast("binary").alias("key"),
                "value",
                F.lit(topic).alias("topic"),
                F.lit(0).alias("partition"),
                (F.col("first") + within).alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(0).alias("timestampType"),
                *more,
                "step",
            ),
            folder,
            apart=placed,
        )
    return Steps(spark, folder, path)


def publish(
    values: DataFrame, path: str | None, topic: str, fmt: str = "parquet", options: dict | None = None,
    publication: str | None = None,
) -> None:
    """Add ``value`` rows to a topic: files in ``path``, or Kafka records (keyless) with ``fmt='kafka'``.

    A file topic numbers its messages without gaps over all publications. Name the
    ``publication`` to be able to repeat the call after a failure: it then adds only what is missing.
    """
    if fmt == "kafka":
        w = values.select("value").write.format("kafka").option("topic", topic)
        if options:
            w = w.options(**options)
        w.save()
        return
    number = F.monotonically_increasing_id()  # the partition, and the row's place in it in the lower 33 bits
    rows = saved(values.select("value", number.alias("number"))).select(
        "value", F.shiftright("number", 33).alias("step"), F.col("number").bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    )
    counts = {r["step"]: r["count"] for r in rows.groupBy("step").count().collect()}
    steps = stage_messages(rows, path, topic, publication or uuid.uuid4().hex, counts)
    for step in sorted(steps.left):
        steps.release(step)
