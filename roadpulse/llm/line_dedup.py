"""Remove lines that an earlier document already holds.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
A key found in several documents keeps its lines in the document with the
smallest ``doc_id`` only. See :mod:`roadpulse.llm.repeats` for how repeats are
found without shuffling every line.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.repeats import signed, surplus_units
from roadpulse.llm.texts import LOWER, SPACE, free_name, read_table, row_function

#: Shorter keys, in code points, are never removed.
MIN_KEY_LENGTH = 10


def _key(line: bytes) -> bytes | None:
    """The line's key, or None when it is too short to remove."""
    key = line.strip(SPACE).translate(LOWER)
    if len(key) < MIN_KEY_LENGTH:
        return None
    if len(key) < 4 * MIN_KEY_LENGTH and len(key.decode("utf-8", "replace")) < MIN_KEY_LENGTH:
        return None
    return key


def line_keys(text: bytes) -> list[bytes]:
    return [k for line in text.split(b"\n") if (k := _key(line)) is not None]


def _cut(text: bytes | None, surplus: list[int] | None) -> dict:
    lines = kept = (text or b"").split(b"\n")
    if surplus:
        drop = set(surplus)
        kept = [
            line for line in lines
            if (k := _key(line)) is None or signed(xxhash.xxh3_64_intdigest(k)) not in drop
        ]
    return {
        "n_lines": len(lines),
        "n_dropped": len(lines) - len(kept),
        "clean_text": b"\n".join(kept).decode("utf-8", "replace"),
    }


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and the struct ``lines`` (``lines_`` if that name is taken).

    Its fields: ``n_lines`` before dropping, ``n_dropped`` and ``clean_text``. A null
    or empty text is one empty line. Rows that share a ``doc_id`` count as one
    document, so a repeated row keeps its lines.
    """
    surplus, lines = free_name(docs, "surplus"), free_name(docs, "lines")
    cut = row_function("struct<n_lines:bigint,n_dropped:bigint,clean_text:string>", _cut)
    repeated = surplus_units(docs, line_keys).withColumnRenamed("surplus", surplus)
    return docs.join(repeated, "doc_id", "left").select(
        *docs.columns, cut(F.col("text").cast("binary"), F.col(surplus)).alias(lines)
    )


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every stored document, and a digest of what stays."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.clean_text", 256).alias("kept_sha256")
    )
