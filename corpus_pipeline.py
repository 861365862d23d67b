"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns what it
keeps, with the same columns; the last one returns training sequences. Stages
are written to the shared folder of ``spark.checkpoint.dir`` between steps, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontamination import find_benchmark_passages
from roadpulse.llm.line_dedup import drop_repeated_lines
from roadpulse.llm.near_duplicates import near_duplicate_groups
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.quality_rules import judge_quality
from roadpulse.llm.texts import free_name, read_table
from roadpulse.session import new_work_dir


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """``columns`` of ``docs`` with a new text, and its length where there is such a column."""
    new = {"text": F.col(text), "n_chars": F.length(text)}
    return docs.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else c for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and failed lines of the others."""
    verdict = free_name(docs, "verdict")
    judged = judge_quality(docs, verdict, kept_only=True)
    return _with_text(judged, docs.columns, f"{verdict}.clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have nothing else."""
    clean = drop_repeated_lines(docs)
    lines = clean.columns[-1]
    left = (F.col(lines)["n_dropped"] == 0) | (F.trim(F.col(lines)["clean_text"]) != "")
    return _with_text(clean.where(left), docs.columns, f"{lines}.clean_text")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents that share an id but not their text are told apart, and ordered by a
    hash of the text. Documents without an id belong to no group and all stay.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    key = free_name(docs, "row")
    named = docs.where("doc_id is not null").withColumn(key, row)
    groups = near_duplicate_groups(named.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = named.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size(F.col(found.columns[-1])["spans"]) == 0).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the pieces of the training sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
