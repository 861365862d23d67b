"""Find text units (lines, chunks) that several documents share.

Two Bloom filters, for units seen once and seen twice or more, are built from
8-byte hashes, in as many parts as the input needs. Only units that the second filter suspects are shuffled, and
only as 16-byte digests, to confirm the repeat and to choose the document that
keeps it: the one with the smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import ids_and_texts, map_rows
from roadpulse.session import checkpoint_root

#: Text that one part of the filters is made for, so that their number follows the input, and the
#: bits of a part while it is filled: over ten for each unit of 40 bytes.
SEGMENT_TEXT = 1 << 23
SEGMENT_BITS = 1 << 21
#: Most tasks that fill parts; each holds one part at a time.
FILLING_TASKS = 1 << 13
#: Most bits of the filter that is sent to every task. Only repeated units are in it. With
#: more of them than it can tell apart it lets more units through to the exact step, which
#: changes cost but no result.
FILTER_BITS = 1 << 28
PROBES = 3
#: Hashes that a task gathers before it passes them on.
HASHES_AT_ONCE = 1 << 20

Units = Callable[[bytes], list[bytes]]


def _bits(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The PROBES positions of each hash in a filter part of ``size`` bits."""
    step = (hashes >> np.uint64(40)) | np.uint64(1)
    for k in range(PROBES):
        yield ((hashes + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)


def _found(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([bits[p] for p in _bits(hashes, len(bits))])


def _add(bits: np.ndarray, hashes: np.ndarray) -> None:
    for p in _bits(hashes, len(bits)):
        bits[p] = True


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    """The part of each hash, from other bits than its places there."""
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(segments)


def _segments(texts: DataFrame) -> int:
    """Parts that the filters of ``texts`` need: a power of two."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << (-(-size // SEGMENT_TEXT) - 1).bit_length() if size else 1


def maybe_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the filter made by :func:`seen_twice` may hold; it misses none."""
    part = _segment(hashes, len(bits)).astype(np.int64)
    hit = np.ones(len(hashes), bool)
    for p in _bits(hashes, bits.shape[1] * 8):
        hit &= (bits[part, p >> 3] >> (7 - (p & 7)).astype(np.uint8)) & 1 == 1
    return hit


def seen_twice(
    texts: DataFrame, units: Units, filter_bits: int = FILTER_BITS, within: bool = False
) -> np.ndarray:
    """A packed Bloom filter, one row per segment, of units that two documents hold.

    With ``within``, also of those that stand twice in one document.

    ``texts`` has ``doc_id`` and the text's bytes. Each task sends the hashes
    of its units, once each, in packed blobs; a segment is then filled by one
    task that holds its two bit arrays and reads the blobs as a stream. The array of
    repeated units is folded until all segments together have ``filter_bits`` at most.
    """
    segments = _segments(texts)
    width = min(SEGMENT_BITS, max(8, filter_bits // segments))

    def hashes(rows):
        held: list[int] = []

        def blobs():
            values, counts = np.unique(np.array(held, np.uint64), return_counts=True)
            part = _segment(values, segments).astype(np.int64)
            order = np.argsort(part, kind="stable")
            values, single, part = values[order], counts[order] == 1, part[order]
            edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)].tolist()
            for a, b in zip(edges, edges[1:]):
                yield int(part[a]), values[a:b][single[a:b]].tobytes(), values[a:b][~single[a:b]].tobytes()

        for _, text in rows:
            found = units(text or b"")
            held += map(xxhash.xxh3_64_intdigest, found if within else set(found))
            if len(held) >= HASHES_AT_ONCE:
                yield from blobs()
                held = []
        if held:
            yield from blobs()

    def fill(rows):
        for s, same in groupby(rows, itemgetter(0)):
            once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
            for _, single, several in same:
                single, several = np.frombuffer(single, np.uint64), np.frombuffer(several, np.uint64)
                _add(twice, several)
                _add(twice, single[_found(once, single)])
                _add(once, single)
                _add(once, several)
            yield s, np.packbits(twice.reshape(-1, width).any(axis=0)).tobytes()

    blobs = map_rows(texts, "segment int, single binary, several binary", hashes)
    by_segment = blobs.repartition(min(segments, FILLING_TASKS), "segment").sortWithinPartitions("segment")
    filled = map_rows(by_segment, "segment int, bits binary", fill)
    out = np.zeros((segments, width // 8), np.uint8)
    for segment, bits in filled.collect():  # filter_bits / 8 bytes in all
        out[segment] = np.frombuffer(bits, np.uint8)
    return out


def surplus_units(docs: DataFrame, units: Units, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For each document, the units that a document with a smaller ``doc_id`` also holds.

    Returns ``doc_id`` and ``surplus``, an array of 64-bit unit hashes; documents
    without such units have no row. Rows that share a ``doc_id`` count as one document.
    """
    checkpoint_root(docs.sparkSession)
    texts = ids_and_texts(docs)
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(texts, units, filter_bits))

    def suspects(rows):
        bits = twice.value

        def tell(held):
            owners, digests, low = zip(*held)
            for i in np.flatnonzero(maybe_repeated(bits, np.array(low, np.uint64))):
                yield owners[i], signed(low[i]), signed(xxhash.xxh64_intdigest(digests[i], 7))

        held = []
        for doc_id, text in rows:
            held += [(doc_id, u, xxhash.xxh3_64_intdigest(u)) for u in set(units(text or b""))]
            if len(held) >= 1 << 14:
                yield from tell(held)
                held = []
        if held:
            yield from tell(held)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = map_rows(texts, f"doc_id {doc_type}, unit bigint, more bigint", suspects).checkpoint()
    kept = (
        found.groupBy("unit", "more")
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
        .where("keeper < last")
        .drop("last")
        .checkpoint()
    )
    return (
        found.join(kept, ["unit", "more"])
        .where("doc_id > keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("unit").alias("surplus"))
    )


def marked_cells(hashes: DataFrame, column: str, cell_bits: int) -> bytes:
    """A bit for each value of the first ``cell_bits`` bits of a hash, 15 or more, set if one of ``hashes`` has it."""
    cell = F.shiftrightunsigned(column, 64 - cell_bits)
    parts = hashes.groupBy(F.shiftright(cell, 15).alias("part")).agg(
        F.bitmap_construct_agg(cell.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    cells = bytearray(1 << cell_bits - 3)
    for part, bits in parts.collect():  # 2 ** cell_bits bits in all
        cells[part << 12 : (part + 1) << 12] = bits
    return bytes(cells)


def signed(value: int) -> int:
    """An unsigned 64-bit number as the ``bigint`` with the same bits."""
    return value - (1 << 64) if value >> 63 else value
