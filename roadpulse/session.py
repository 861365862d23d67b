"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, TimestampType

# Largest side, in measured bytes, that a join may broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.
    Only a local-mode session without the setting gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="roadpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/roadpulse/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, which cuts its plan and lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _bytes_of(column: str, kind: DataType) -> Column:
    """Size of a value, about: fixed-width values take 8 bytes, others as much as their text."""
    if isinstance(kind, (NumericType, BooleanType, DateType, TimestampType)):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(F.col(column).cast("string")), F.lit(0))


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when its rows measure at most ``limit`` bytes; else leave it.

    The measurement runs on the (small) dimension table only. Beyond the limit
    the optimizer chooses the join.
    """
    row = sum((_bytes_of(f.name, f.dataType) for f in df.schema.fields), F.lit(8))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
