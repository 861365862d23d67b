"""Remove passages that an earlier document holds, chunk by chunk.

Texts are cut where a rolling hash of the last bytes is smaller than at all places
close by. The cuts depend on the text around them only, so an insertion shifts no
chunk but its own, and a copied passage has the same chunks in every document. No
two cuts are close together, so every chunk is long enough to be compared. Chunks are compared by
digest, and each stays where it first stands: in the document with the smallest
``doc_id``, at its first place there.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.repeats import FILTER_BITS, signed, surplus_units
from roadpulse.llm.rolling import gear_hashes, sliding_minimum
from roadpulse.llm.texts import free_name, read_table, row_function

#: The least length of a chunk, unless the whole text is shorter; the mean is twice that.
#: A passage of 50 words holds several chunks.
MIN_CHUNK = 24


def chunks(text: bytes) -> list[bytes]:
    """``text`` cut after each byte whose rolling hash is the first smallest within ``MIN_CHUNK`` bytes."""
    width = 2 * MIN_CHUNK + 1
    if len(text) < width:
        return [text] if text else []
    hashes = gear_hashes(text).astype(np.uint64) << np.uint64(32) | np.arange(len(text), dtype=np.uint64)
    cuts = np.flatnonzero(sliding_minimum(hashes, width) == hashes[MIN_CHUNK:-MIN_CHUNK]) + MIN_CHUNK + 1
    edges = [0, *cuts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def _cut(text: bytes | None, surplus: list[int] | None) -> dict:
    seen = set(surplus or ())
    parts, kept, removed = chunks(text or b""), [], 0
    for part in parts:
        mark = signed(xxhash.xxh3_64_intdigest(part))
        if mark in seen:
            removed += 1
            continue
        seen.add(mark)
        kept.append(part)
    clean = b"".join(kept)
    return {
        "n_chunks": len(parts),
        "n_removed": removed,
        "removed_bytes": len(text or b"") - len(clean),
        "clean_text": clean.decode("utf-8", "ignore"),
    }


def drop_repeated_chunks(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The columns of ``docs`` and the struct ``chunks`` (``chunks_`` if that name is taken).

    Its fields: ``n_chunks``, ``n_removed``, ``removed_bytes`` and ``clean_text``, in which
    a character that a cut has split is left out. A null text counts as empty and
    has no chunks. Rows that share a ``doc_id`` count as one document.
    """
    surplus, name = free_name(docs, "surplus"), free_name(docs, "chunks")
    schema = "struct<n_chunks:bigint,n_removed:bigint,removed_bytes:bigint,clean_text:string>"
    repeated = surplus_units(docs, chunks, filter_bits).withColumnRenamed("surplus", surplus)
    return docs.join(repeated, "doc_id", "left").select(
        *docs.columns, row_function(schema, _cut)(F.col("text").cast("binary"), F.col(surplus)).alias(name)
    )


def repeated_chunks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document repeats earlier text, and a digest of the rest."""
    docs = drop_repeated_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "chunks.n_chunks", "chunks.n_removed", "chunks.removed_bytes",
        F.sha2("chunks.clean_text", 256).alias("kept_sha256"),
    )
