"""Find and remove long byte strings that stand in several places.

Every window of ``length`` bytes is filed under its anchor, the 32 bytes in it with
the smallest rolling hash, so equal windows meet under one anchor. Consecutive
windows with one anchor travel as one stretch of text, and equal stretches as one.
The windows of an anchor's stretches are put in suffix order. A window with a smaller
position before or after it there, and ``length`` bytes in common with all between, has
a previous factor of that length: it is a later copy. Shorter factors do not matter, so
the array of longest previous factors only tells which ones reach ``length``.

An anchor with many different stretches is too much for one task. Each window there is
filed under its own digest instead, where all are equal and merge before they move.
"""

from __future__ import annotations

from itertools import groupby
from operator import eq, itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.repeats import marked_cells, maybe_repeated, seen_twice, signed
from roadpulse.llm.rolling import SPAN, gear_hashes, sliding_minimum
from roadpulse.llm.texts import free_name, ids_and_texts, map_rows, read_table, row_function
from roadpulse.session import checkpoint_root

LENGTH = 400
#: Windows that are put in order at a time.
SORTED_AT_ONCE = 1 << 15
#: Different stretches of an anchor from which on its windows are filed one by one. Below
#: it, a task holds some 40 MB of an anchor's text.
CROWDED = 1 << 16
#: Cells of the table of crowded anchors. An anchor that shares a crowded one's cell is
#: treated like it, which changes cost but no result.
CELL_BITS = 24


def stretches(text: bytes, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """(first window, number of windows, anchor) of each run of windows with one anchor."""
    if len(text) < length:
        return []
    mixed = (gear_hashes(text) * np.uint32(0x9E3779B1)).astype(np.uint64) << np.uint64(32)
    ends = mixed[SPAN - 1 :] | np.arange(len(text) - SPAN + 1, dtype=np.uint64)
    anchors = (sliding_minimum(ends, length - SPAN + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1]
    return list(zip(first.tolist(), np.diff(np.r_[first, len(anchors)]).tolist(), anchors[first].tolist()))


def previous_factors(content: list[bytes], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For strings in suffix order: which have an equal one, and which have an equal one at a smaller place."""
    same = np.fromiter(map(eq, content, content[1:]), bool, len(content) - 1)
    run = np.r_[0, np.cumsum(~same)] * (int(place.max()) + 1)
    # the offset of each run keeps smaller places of other runs out of sight
    before = np.minimum.accumulate(place - run) < place - run
    after = np.minimum.accumulate((place + run)[::-1])[::-1] < place + run
    return np.r_[same, False] | np.r_[False, same], before | after


def _copies(group: list[tuple], length: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For the stretches of one anchor: windows that stand elsewhere too, and those that do so earlier.

    ``group`` has (place of the first copy, copies, windows before the anchor, windows,
    text). Equal windows lie equally far before the anchor, so some distances are put in
    suffix order at a time.
    """
    repeated = [np.full(n, copies > 1) for _, copies, _, n, _ in group]
    later = [np.zeros(n, bool) for _, _, _, n, _ in group]
    if len(group) > 1:
        rank = np.empty(len(group), np.int64)
        rank[sorted(range(len(group)), key=lambda k: group[k][0])] = np.arange(len(group))
        step = max(1, SORTED_AT_ONCE // len(group))
        for low in range(0, max(g[2] for g in group) + 1, step):
            windows = [
                (text[x : x + length], k, x)
                for k, (_, _, before, n, text) in enumerate(group)
                for x in range(max(0, before - low - step + 1), min(n, before - low + 1))
            ]
            if len(windows) < 2:
                continue
            windows.sort(key=itemgetter(0))
            content, owner, at = zip(*windows)
            for marks, found in zip((repeated, later), previous_factors(content, rank[list(owner)])):
                for i in np.flatnonzero(found).tolist():
                    marks[owner[i]][at[i]] = True
    return repeated, later


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id`` and ``spans``: byte ranges that strings of ``length`` bytes with copies cover.

    The range of a string's first copy, that with the smallest ``doc_id`` and place,
    is left out unless ``keep_first`` is false. Documents without such strings
    have no row. Matches never cross documents.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = ids_and_texts(docs)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def keys(text: bytes) -> list[bytes]:
        return [text[a : a + SPAN] for _, _, a in stretches(text, length)]

    twice = spark.sparkContext.broadcast(seen_twice(texts, keys, within=True))

    def suspects(rows):
        """Stretches whose anchor stands elsewhere too: anchor, text, document, first window, windows before the anchor, windows."""
        for doc_id, text in rows:
            found = stretches(text or b"", length)
            if not found:
                continue
            anchors = np.array([xxhash.xxh3_64_intdigest(text[a : a + SPAN]) for _, _, a in found], np.uint64)
            for k in np.flatnonzero(maybe_repeated(twice.value, anchors)):
                first, n, anchor = found[k]
                yield int(anchors[k]), text[first : first + n + length - 1], doc_id, first, anchor - first, n

    def digests(rows):
        for anchor, part, *_ in suspects(rows):
            yield signed(anchor), signed(xxhash.xxh3_64_intdigest(part))

    crowded = spark.sparkContext.broadcast(_crowded(map_rows(texts, "anchor bigint, digest bigint", digests)))

    def filed(rows):
        for anchor, part, doc_id, first, before, n in suspects(rows):
            cell = anchor >> 64 - CELL_BITS
            if crowded.value[cell >> 3] >> (cell & 7) & 1:
                for x in range(n):
                    digest = xxhash.xxh3_128_intdigest(part[x : x + length])
                    yield signed(digest >> 64), signed(digest & (1 << 64) - 1), doc_id, first + x, 0, 1, b""
            else:
                yield signed(anchor), signed(xxhash.xxh3_64_intdigest(part)), doc_id, first, before, n, part

    found = map_rows(
        texts, f"anchor bigint, digest bigint, doc_id {doc_type}, first bigint, before int, n int, part binary", filed
    )
    place = F.struct("doc_id", "first")
    distinct = found.groupBy("anchor", "digest").agg(
        F.min(place).alias("place"), F.count("*").alias("copies"),
        F.first("before").alias("before"), F.first("n").alias("n"), F.first("part").alias("part"),
    )

    def compare(rows):
        for anchor, same in groupby(rows, itemgetter(0)):
            same = list(same)
            group = [((p["doc_id"], p["first"]), copies, before, n, part) for _, _, p, copies, before, n, part in same]
            for (_, digest, p, *_), repeated, later in zip(same, *_copies(group, length)):
                if repeated.any():
                    yield anchor, digest, p, _ranges(repeated), _ranges(later)

    spans = "array<struct<first:bigint,until:bigint>>"
    repeated = map_rows(
        distinct.repartition("anchor").sortWithinPartitions("anchor"),
        f"anchor bigint, digest bigint, place struct<doc_id:{doc_type},first:bigint>, every {spans}, later {spans}",
        compare,
    ).checkpoint()
    own = F.when(place == F.col("place"), F.col("later")).otherwise(F.col("every")) if keep_first else F.col("every")
    moved = F.transform(own, lambda s: F.struct(
        (F.col("first") + s["first"]).alias("first"), (F.col("first") + s["until"] + length - 1).alias("until")
    ))
    return (
        found.drop("part", "before", "n")
        .join(repeated, ["anchor", "digest"])
        .select("doc_id", moved.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _crowded(stretches: DataFrame) -> bytes:
    """A bit for each cell of anchors, set if one of them has ``CROWDED`` different stretches or more."""
    several = stretches.distinct().groupBy("anchor").count().where(F.col("count") >= CROWDED)
    return marked_cells(several, "anchor", CELL_BITS)


def _ranges(marks: np.ndarray) -> list[dict]:
    return [{"first": a, "until": b} for a, b in _runs(marks)]


def _cut(text: bytes | None, spans: list[dict] | None) -> dict:
    text = text or b""
    kept, at, removed, runs = [], 0, 0, 0
    until = -1
    for span in sorted(spans or (), key=itemgetter("first")):
        if span["first"] > until:
            kept.append(text[at : span["first"]])
            runs += 1
        until = at = max(until, span["until"])
    kept.append(text[at:])
    clean = b"".join(kept)
    return {"n_bytes": len(text), "n_removed": len(text) - len(clean), "n_spans": runs, "clean": clean}


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """The columns of ``docs`` and the struct ``repeats`` (``repeats_`` if that name is taken).

    Its fields: ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``clean``, the
    bytes that stay. A null text counts as empty; texts shorter than ``length`` stay
    whole. Repeated rows are copies of one another.
    """
    spans, name = free_name(docs, "spans"), free_name(docs, "repeats")
    cut = row_function("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,clean:binary>", _cut)
    found = repeated_spans(docs, length, keep_first).withColumnRenamed("spans", spans)
    return docs.join(found, "doc_id", "left").select(
        *docs.columns, cut(F.col("text").cast("binary"), F.col(spans)).alias(name)
    )


def repeated_strings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document loses if no copy of a repeated string stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs, keep_first=False).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
        F.sha2("repeats.clean", 256).alias("kept_sha256"),
    )
