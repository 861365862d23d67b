"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is mapped to the bit counts of its 32 two-bit segments.
The Manhattan distance of two such vectors never exceeds the number of bits in
which the fingerprints differ, so a range join over the vectors finds every
link, and only its candidates need the exact test.

The vectors' axes are split into ``SLABS`` slabs. Two vectors at distance 3 or
less agree entirely in at least ``SLABS - 3`` of them, so the grid cells of the
join are the counts in each choice of that many slabs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.repeats import signed
from roadpulse.llm.texts import LOWER, ids_and_texts, map_rows, read_table
from roadpulse.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLABS = 6
HASH_SEED = 42
#: Fingerprints that are compared at once. A cell with more is dealt out in pairs of blocks.
BLOCK = 2048
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the XXH64 hashes of all shingles; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 14):
        part = hashes[lo : lo + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def segment_counts(fingerprint: Column) -> Column:
    """The bit count of each two-bit segment, written in unary: 00, 01 or 11.

    The bits in which two such values differ are then the Manhattan distance of
    the two count vectors.
    """
    low = F.lit(LOW_BITS)
    shifted = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(low)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _slab_masks(max_distance: int) -> list[int]:
    """The bits of each choice of slabs in which close vectors must agree."""
    edges = [2 * round(32 * k / SLABS) for k in range(SLABS + 1)]
    slabs = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(slabs, SLABS - max_distance)]


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct ``print`` values and a ``node`` for each. In every cell
    the links form a spanning forest: as connected as all close pairs are, but
    never more links than fingerprints.
    """
    if not 0 <= max_distance < SLABS:
        raise ValueError(f"max_distance must be from 0 to {SLABS - 1}")
    counts = segment_counts(F.col("print"))
    masks = _slab_masks(max_distance)
    cells = prints.select(
        "node", "print",
        F.explode(F.array(*[
            F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(signed(m)))) for k, m in enumerate(masks)
        ])).alias("cell"),
    )
    sizes = cells.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    # a cell of more than BLOCK members is compared block by block, each pair of blocks by itself
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("print"), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda o: F.struct(F.least(o, mine).alias("i"), F.greatest(o, mine).alias("j"))
    )
    dealt = (
        cells.join(sizes, "cell")
        .select("cell", F.explode(pairs).alias("pair"), "node", "print")
        .select(F.xxhash64("cell", "pair").alias("cell"), "node", "print")
    )
    node = prints.schema["node"].dataType.simpleString()
    return map_rows(
        dealt.repartition("cell").sortWithinPartitions("cell"),
        f"a {node}, b {node}",
        lambda rows: _forests(rows, max_distance),
    ).distinct()


def _forests(rows, max_distance):
    """A spanning forest of the close pairs of each run of rows with one cell."""
    cell, nodes, prints = None, [], []
    for c, node, value in rows:
        if c != cell:
            yield from _forest(nodes, prints, max_distance)
            cell, nodes, prints = c, [], []
        nodes.append(node)
        prints.append(value)
    yield from _forest(nodes, prints, max_distance)


def _forest(nodes, prints, max_distance):
    if len(nodes) == 2:  # most cells
        if ((prints[0] ^ prints[1]) & ((1 << 64) - 1)).bit_count() <= max_distance:
            yield nodes[0], nodes[1]
        return
    values = np.array(prints, np.int64).view(np.uint64)
    left = np.arange(len(nodes))  # not reached yet
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= max_distance
            for other in left[near]:
                yield nodes[at], nodes[other]
            reached += list(left[near])
            left = left[~near]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other. A text of fewer words than a shingle is one shingle.
    """
    checkpoint_root(docs.sparkSession)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    prints = map_rows(
        ids_and_texts(docs),
        f"doc_id {doc_type}, print bigint",
        lambda rows: ((i, signed(fingerprint(t, shingle_words))) for i, t in rows),
    ).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = connected_components(close_pairs(distinct, max_distance))
    labels = distinct.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every stored document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
