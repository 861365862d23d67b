"""The streaming job: topic -> decoded positions -> raw store and statistics log.

Two independent queries read the same topic: an append-only raw sink and
an update-mode aggregate of (t, link) whose micro-batches are written to
the revision log through ``foreachBatch``. Each batch lands in its own
(run_id, batch_id) partition with dynamic overwrite, so a batch replayed
after a failure replaces its own rows instead of duplicating them. Both
queries checkpoint under one root next to the stores they write, so a
restart resumes state, offsets and batch numbering together.

No watermark is set: a late row revises its (t, link) group, and state
holds one entry per (t, link) of the run. For long runs over large networks
choose ``state_store="rocksdb"``: it keeps state on the executors' disks instead
of their memory, and saves only what a batch changed.

With ``decode_once`` the statistics query follows the raw store instead of the topic:
messages are parsed once, and it reads three decoded columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.operators import linkstats, messages, statslog
from roadpulse.sources import stores
from roadpulse.streaming.runner import await_all, session_settings
from roadpulse.streaming.topic import FILES_PER_TRIGGER, read_topic_stream


#: Session settings of each place to keep the state of aggregates in.
STATE_STORES = {
    "memory": {},
    "rocksdb": {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    },
}


@dataclass(frozen=True)
class StreamStores:
    """Folders of one pipeline: stores in format ``fmt`` plus one checkpoint per query, all under ``root``."""

    root: str
    fmt: str = "parquet"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def log(self) -> str:
        return f"{self.root}/stats_log"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def link_stats_stream(decoded: DataFrame) -> DataFrame:
    """Count and mean speed per (t, link) of every decoded row, no moving filter."""
    return linkstats.link_stats(decoded)


def start_raw_sink(decoded: DataFrame, st: StreamStores, trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded message (nine position columns) to the raw store."""
    w = (
        decoded.select(*schemas.POSITION_COLUMNS)
        .writeStream
        .format(st.fmt)
        .outputMode("append")
        .option("path", st.raw)
        .option("checkpointLocation", st.checkpoint("raw"))
    )
    return _trigger(w, trigger).start()


def start_stats_log(stats: DataFrame, st: StreamStores, run_id: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's changed (time, link) groups to the log with their batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "time", "link", "vcount", "vspeed",
            F.lit(run_id).cast("bigint").alias("run_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        stores.write_log_batches(rows, st.log, st.fmt, unique=True)

    w = stats.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", st.checkpoint("stats"))
    return _trigger(w, trigger).start()


def start_console(stats: DataFrame, st: StreamStores, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch's changed groups (for watching a run)."""
    w = stats.writeStream.outputMode("update").format("console").option("checkpointLocation", st.checkpoint("console"))
    return _trigger(w, trigger).start()


def run_to_stores(
    spark: SparkSession,
    topic: str | None,
    root: str,
    run_id: int = 0,
    console: bool = False,
    trigger: dict | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    store_fmt: str = "parquet",
    state_store: str = "memory",
    decode_once: bool = False,
) -> StreamStores:
    """Run the raw sink and the statistics log over ``topic`` until the available data is processed.

    With the default available-now trigger the job ends when the topic is
    drained; pass ``trigger={"processingTime": "1 second"}`` for a
    long-running job (then stop it with ``runner.stop_all``). All queries
    are awaited, and all are stopped if any one fails. A run that resumes keeps the
    ``state_store`` and ``decode_once`` it began with.
    """
    st = StreamStores(root, store_fmt)
    source = read_topic_stream(spark, topic, fmt, options, max_files_per_trigger)
    with session_settings(spark, STATE_STORES[state_store]):
        queries = start_stores(source, st, run_id, console, trigger, decode_once, max_files_per_trigger)
    await_all(queries)
    return st


def read_raw_stream(spark: SparkSession, st: StreamStores, max_files_per_trigger: int | None = None) -> DataFrame:
    """Positions as the raw sink stores them. Files of a batch that did not commit are not seen."""
    reader = spark.readStream.schema(schemas.POSITION).format(st.fmt)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER).load(st.raw)


def start_stores(
    source: DataFrame,
    st: StreamStores,
    run_id: int = 0,
    console: bool = False,
    trigger: dict | None = None,
    decode_once: bool = False,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the queries that keep both stores of ``st`` (and the console, if wanted) from topic messages.

    The raw store's query comes first: with ``decode_once`` the others follow that store.
    """
    queries = [start_raw_sink(messages.decode_positions(source, keep_key=False), st, trigger)]
    if decode_once:
        if trigger is None or "availableNow" in trigger:
            await_all(queries)  # what is available to the statistics is what the raw store then holds
        stats = link_stats_stream(read_raw_stream(source.sparkSession, st, max_files_per_trigger))
    else:
        stats = link_stats_stream(messages.decode_positions(source, keep_key=False, fields=["t", "link", "v"]))
    queries.append(start_stats_log(stats, st, run_id, trigger))
    if console:
        queries.append(start_console(stats, st, trigger))
    return queries


def current_link_stats(spark: SparkSession, st: StreamStores) -> DataFrame:
    """Newest revision of every (time, link) statistic in the log, without ids."""
    return statslog.current_stats(stores.read_log(spark, st.log, st.fmt))


def raw_rows(spark: SparkSession, st: StreamStores) -> DataFrame:
    return stores.read_raw_store(spark, st.raw, st.fmt)
