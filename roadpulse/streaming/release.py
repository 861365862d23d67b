"""Prepare rows once, then hand them out step by step by moving files.

A step's rows lie in files of their own, under names that never change. Moving a file
into the folder that readers watch is atomic and costs no Spark job, so steps can follow
each other at any pace, and a step that is released again after a crash moves only what
is still there.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from roadpulse.streaming.runner import session_settings

# A step of more rows than this is split into several files.
ROWS_PER_FILE = 5_000_000


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, which may be local, HDFS or another store that can rename."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` unless ``target`` exists; returns whether it was moved."""
    (old, fs), (new, _) = hadoop_path(spark, source), hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    return not fs.exists(new) and fs.rename(old, new)


def stage(rows: DataFrame, folder: str, apart: bool = False) -> None:
    """Write ``rows`` to ``folder``, each value of ``step`` in files of its own; a folder that exists stays as it is.

    The folder appears with all its files at once, so an interrupted call leaves none. Rows are
    shuffled and sorted by their step unless each step has a partition of its own already (``apart``).
    """
    spark = rows.sparkSession
    if exists(spark, folder):
        return
    head, _, name = folder.rpartition("/")
    draft = f"{head}/.{name}-{uuid.uuid4().hex[:12]}"
    placed = rows if apart else rows.repartition("step").sortWithinPartitions("step")
    # Spark sorts the rows of a task by step before it writes them, unless fewer files than this are open at a time.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"} if apart else {}):
        placed.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("step").parquet(draft)
    if not move(spark, draft, folder) and not exists(spark, folder):
        raise OSError(f"cannot move prepared rows to {folder}")


class Steps:
    """The steps of a staged folder that have not been released to ``target`` yet."""

    def __init__(self, spark: SparkSession, folder: str, target: str):
        self.target, self.fs = hadoop_path(spark, target)
        self.fs.mkdirs(self.target)
        self.name, self.path = folder.rpartition("/")[2], spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.last = 0
        self.left: defaultdict[int, list[str]] = defaultdict(list)
        files = hadoop_path(spark, f"{folder}/step=*/part-*")[0]
        for file in self.fs.globStatus(files) or ():
            text = file.getPath().toString()
            self.left[int(text.rpartition("/")[0].rpartition("=")[2])].append(text)

    def release(self, step: int) -> None:
        """Move the step's files to the target; a stream reads them in the order of release."""
        for file in sorted(self.left.pop(step, ())):
            source = self.path(file)
            new = self.path(self.target, f"{self.name}-{step:012d}-{source.getName()}")
            self.fs.setTimes(source, self._now(), -1)
            if not self.fs.rename(source, new):
                raise OSError(f"cannot release {file}")

    def _now(self) -> int:
        """Milliseconds that rise with every call, since streams order files by their time."""
        self.last = max(self.last + 1, int(time.time() * 1000))
        return self.last
