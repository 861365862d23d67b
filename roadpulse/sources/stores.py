"""Result stores: the raw position store and the statistics revision log.

Both are folders of Parquet (or any file format Spark writes). The log is
partitioned by ``run_id`` and ``batch_id`` (or spans of batches), so writing a micro-batch with
dynamic partition overwrite replaces exactly that batch's earlier rows: a
retried batch upserts on (run_id, batch_id, time, link) instead of
duplicating them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators.statslog import dedup_log_keys

LOG_COLUMNS = ["run_id", "batch_id", "time", "link", "vcount", "vspeed"]
_LOG_SCHEMA = "time DOUBLE, link STRING, vcount BIGINT, vspeed DOUBLE, run_id BIGINT, batch_id BIGINT"


def write_log_batches(rows: DataFrame, path: str, fmt: str = "parquet", unique: bool = False, span: int = 1) -> None:
    """Upsert statistics rows into the log at ``path``, one partition per (run_id, batch_id).

    A row replaces the stored one of its (run_id, batch_id, time, link); all
    other rows stay. Running it twice with the same input leaves the table
    unchanged. Pass ``unique=True`` when the rows are whole batches with one row
    per key, as a micro-batch of an update-mode aggregate is: they then replace
    their batches without a look at what is stored.

    In a log that is loaded in bulk, ``span`` batches of a run can share a partition: a folder
    for each of very many small batches takes longer to list than to read. A log keeps
    the span it began with.
    """
    if unique and span > 1:
        raise ValueError("whole batches can only be replaced where each has a partition of its own")
    folder = ["run_id", "batch_id" if span == 1 else "batches"]
    columns = list(dict.fromkeys([*LOG_COLUMNS, *folder]))

    def placed(log: DataFrame) -> DataFrame:
        return log.withColumn("batches", F.floor(F.col("batch_id") / span)).select(*columns)

    batch = placed(rows if unique else dedup_log_keys(rows))
    if not unique and path_exists(rows.sparkSession, path):
        touched = placed(read_log(rows.sparkSession, path, fmt)).join(batch.select(*folder).distinct(), folder, "left_semi")
        new = batch.alias("new")
        same = [touched[c].eqNullSafe(F.col(f"new.{c}")) for c in LOG_COLUMNS[:4]]
        batch = touched.join(new, same, "left_anti").select(*columns).unionByName(batch)
    # Rebalance groups each batch's rows into few files, and lets adaptive
    # execution split a batch far larger than the rest across several tasks.
    (
        batch.hint("rebalance", *folder)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folder)
        .format(fmt)
        .save(path)
    )


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored log with declared types (partition discovery alone would infer INT ids)."""
    return spark.read.schema(_LOG_SCHEMA).format(fmt).load(path).select(*LOG_COLUMNS)


def read_log_files(spark: SparkSession, path: str, files: list[str], fmt: str = "parquet") -> DataFrame:
    """Some files of the log at ``path``."""
    return spark.read.schema(_LOG_SCHEMA).format(fmt).option("basePath", path).load(files).select(*LOG_COLUMNS)


def write_compacted(compacted: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write current statistics beside the log, partitioned by run."""
    compacted.write.mode("overwrite").partitionBy("run_id").format(fmt).save(path)


def read_raw_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schemas.POSITION).format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def upsert_bucketed(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: list[str],
    merge,
    buckets: int = 64,
    fmt: str = "parquet",
) -> None:
    """Merge ``updates`` into the table at ``path``, rewriting only the buckets they touch.

    The table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
    ``merge(old, new)`` receives the stored rows of the touched buckets and
    the updates (both with ``bucket``) and returns the rows those buckets
    should hold; they replace the buckets by dynamic partition overwrite, which
    leaves a bucket without new rows as it is. So ``merge`` must mark rows as
    gone rather than leave a bucket that had rows empty.
    The touched-bucket list has at most ``buckets`` rows, so it is
    broadcast to prune the read to those partitions.
    """
    new = updates.withColumn("bucket", bucket_of(key, buckets))
    if path_exists(spark, path):
        touched = F.broadcast(new.select("bucket").distinct())
        old = spark.read.schema(new.schema).format(fmt).load(path).join(touched, "bucket", "left_semi")
        rows = merge(old.select(*new.columns), new)
    else:
        rows = merge(None, new)
    (
        rows.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .format(fmt)
        .save(path)
    )
