"""Phrases that a corpus uses far more often than their parts would suggest.

Every four words in a row are an edge of a weighted de Bruijn graph, from their first
three words to their last three. Only these edges are counted and shuffled, together
with the shorter windows at the ends of pieces. What flows through a node, its edges
and its piece ends, is the count of the shorter phrase, so no shorter phrase is ever
counted on its own. Where all that flows through a node goes on the same way, node and
edge are stored as one row: a unary path.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.texts import LOWER, ROWS_AT_ONCE, map_rows, read_table
from roadpulse.session import saved

WORDS = 4
MIN_COUNT = 30
#: Share of a phrase's places, in percent, from which a longer phrase stands for it.
COVERED = 80
TOP = 2000
#: Different windows, or hashes of two and three words, that a task counts before it passes them on.
WINDOWS_AT_ONCE = 1 << 19
HASHES_AT_ONCE = 1 << 22
#: Low bits of a 32-bit hash; those that share the others are counted together, in one array.
COUNTED_BITS = 22
#: Most bits of the filter of frequent hashes. With more than it can tell apart, more
#: windows are shuffled; the result stays the same.
FILTER_BITS = 29
#: Parts of a language that are ranked by themselves before the whole is.
PARTS = 64

#: Bytes of text that are cut into words together, and words that are hashed together.
TEXT_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 14

#: Lower-cased text with a byte 0 between words. Lower-casing sets capitals free: B marks the
#: end of a piece, and A stands for a byte 0 of the text.
END = ord("B")
PIECES = bytes(END if b in b".,;:!?\n\x0b\x0c\r" else 0 if b in b" \t" else LOWER[b] or 65 for b in range(256))

#: Random factors for the bytes of a word and for their places in it; what parts words counts nothing.
CODES, PLACES = np.random.default_rng(0).integers(1 << 64, size=(2, 256), dtype=np.uint64) | np.uint64(1)
CODES[[0, END]] = 0


def _joined(rows: Iterator[tuple]) -> Iterator[tuple[str, bytes]]:
    """Texts of a language in one, as separate pieces."""
    held, size = defaultdict(list), 0
    for lang, text in rows:
        held[lang].append(text or b"")
        size += len(held[lang][-1])
        if size >= TEXT_AT_ONCE:
            yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())
            held, size = defaultdict(list), 0
    yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())


def _word_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the word at each of ``starts``."""
    found, stops = [], np.r_[starts, len(text)]
    for lo in range(0, len(starts), WORDS_AT_ONCE):
        at = stops[lo : lo + WORDS_AT_ONCE + 1] - stops[lo]
        some = text[stops[lo] : stops[lo] + at[-1]]
        place = np.arange(len(some)) - np.repeat(at[:-1], np.diff(at)) & 255
        found.append(np.add.reduceat(CODES[some] * PLACES[place], at[:-1]))
    return np.concatenate(found)


def _words_and_hashes(rows: Iterator[tuple]) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, text, (start, end) of its words, and 32-bit hashes of the two and the three words from each on.

    One byte 0 stands between two words of a piece. The hash is 0 where a piece ends among its words.
    """
    for lang, joined in _joined(rows):
        text = np.frombuffer(joined.translate(PIECES), np.uint8)
        text = text[np.r_[text[:1] > 0, (text[1:] > 0) | (text[:-1] > 0)]]
        inside = np.r_[False, (text > 0) & (text != END), False]
        words = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        if not len(words):
            continue
        each = _word_hashes(text, words[:, 0])
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang) | 1)
        pairs = (each[:-1] * np.uint64(0x9E3779B97F4A7C15) + (each[1:] ^ seed)) * seed
        triples = (pairs[:-1] ^ pairs[:-1] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + each[2:] * seed
        pairs, triples = (np.maximum(h >> np.uint64(32), 1).astype(np.uint32) for h in (pairs, triples))
        ends = (words[1:, 0] - words[:-1, 1] > 1) | (text[words[:-1, 1]] == END)
        pairs[ends] = 0
        triples[ends[:-1] | ends[1:]] = 0
        yield lang, text.tobytes(), words, pairs, triples


def _in_batches(some: Callable[[Iterator[tuple]], Iterator[tuple]]) -> Callable:
    """``some``, which turns rows into pairs of equally long lists or arrays, for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(lo, ROWS_AT_ONCE) for batch in batches for lo in range(0, batch.num_rows, ROWS_AT_ONCE))
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        for values, counts in some(rows):
            for lo in range(0, len(values), 1 << 15):
                hi = lo + (1 << 15)
                yield pa.RecordBatch.from_arrays([pa.array(values[lo:hi]), pa.array(counts[lo:hi])], ["value", "n"])

    return run


def _hash_counts(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes, bytes]]:
    """Hashes of two and three words and their counts in some documents, in packed parts by their high bits."""

    def parts():
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        part = values >> np.uint32(COUNTED_BITS)
        edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(values)]
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield int(part[lo]), values[lo:hi].tobytes(), counts[lo:hi].astype(np.uint32).tobytes()

    held, size = [], 0
    for *_, pairs, triples in _words_and_hashes(rows):
        for hashes in (pairs, triples):
            held.append(hashes[hashes > 0])
            size += len(held[-1])
        if size >= HASHES_AT_ONCE:
            yield from parts()
            held, size = [], 0
    if size:
        yield from parts()


def _frequent(rows: Iterator[tuple], min_count: int) -> Iterator[tuple[int]]:
    """The hashes with ``min_count`` places in all, from packed parts in the order of their high bits."""
    for part, same in groupby(rows, itemgetter(0)):
        total = np.zeros(1 << COUNTED_BITS, np.uint32)
        for _, hashes, counts in same:
            at = np.frombuffer(hashes, np.uint32) & np.uint32((1 << COUNTED_BITS) - 1)
            total[at] = np.minimum(total[at] + np.minimum(np.frombuffer(counts, np.uint32), min_count), min_count)
        yield from (((part << COUNTED_BITS) + at,) for at in np.flatnonzero(total >= min_count).tolist())


def _frequent_hashes(texts: DataFrame, min_count: int) -> tuple[np.ndarray, int]:
    """A packed bit for each cell of hashes that may be frequent, and how many low bits of a hash its cell leaves out."""
    counts = map_rows(texts, "part int, hashes binary, counts binary", _hash_counts)
    counts = counts.repartition("part").sortWithinPartitions("part")
    found = saved(map_rows(counts, "value bigint", lambda rows: _frequent(rows, min_count)))
    bits = min(FILTER_BITS, max(16, found.count().bit_length() + 4))
    cell = F.shiftright("value", 32 - bits)
    parts = found.groupBy(F.shiftright(cell, 15).alias("part")).agg(
        F.bitmap_construct_agg(cell.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    cells = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for part, some in parts.toLocalIterator():  # 2 ** FILTER_BITS bits in all
        cells[part] = np.frombuffer(some, np.uint8)
    return cells.ravel(), 32 - bits


def _edges(rows: Iterator[tuple], cells: np.ndarray, low: int) -> Iterator[tuple]:
    """Windows and counts of some documents, summed where they fit in memory.

    A window holds the language and, from every word on, ``WORDS`` words or what its piece
    has left. A phrase with two or three rare words in a row is rare, so a window ends before
    it would hold such words.
    """
    held: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

    def emit():
        for lang, found in held.items():
            head = lang.encode().hex().encode() + b"\0"
            yield [head + window for window in found], list(found.values())
        held.clear()

    def frequent(hashes: np.ndarray) -> np.ndarray:
        cell = hashes >> np.uint32(low)
        return (hashes > 0) & (cells[cell >> np.uint32(3)] >> (cell & np.uint32(7)).astype(np.uint8) & 1 == 1)

    for lang, text, words, pairs, triples in _words_and_hashes(rows):
        reach = np.r_[frequent(pairs), False]
        way = np.r_[frequent(triples), np.zeros(WORDS, bool)]
        last = np.arange(len(words)) + reach
        for k in range(WORDS - 2):
            reach &= way[k : k + len(words)]
            last += reach
        held[lang].update([text[lo:hi] for lo, hi in zip(words[:, 0].tolist(), words[last, 1].tolist())])
        if sum(map(len, held.values())) >= WINDOWS_AT_ONCE:
            yield from emit()
    yield from emit()


def _flows(rows: Iterator[tuple], min_count: int) -> Iterator[tuple]:
    """(phrase, shortest, count) from sorted windows: its beginnings of ``shortest`` words or more have that count too.

    Single words come with the part of their count that is known here.
    """
    path: list[list] = []  # language, then words: [word, count, the row of its only way on]

    def leave(keep: int):
        while len(path) > max(keep, 1):
            size = len(path) - 1
            _, n, row = path[-1]
            if row and (row[2] != n or size == 1):
                yield row
                row = None
            if row:
                row = row[0], size, n
            elif n >= min_count or size == 1:
                row = b"\0".join([p[0] for p in path]), size, n
            path.pop()
            if size == 1:
                yield row
                continue
            path[-1][1] += n
            if row:
                if path[-1][2]:
                    yield path[-1][2]
                path[-1][2] = row

    for window, n in rows:
        words = window.split(b"\0")
        same = 0
        for (word, *_), other in zip(path, words):
            if word != other:
                break
            same += 1
        if same < len(path):
            yield from leave(same)
            del path[same:]
        path += [[word, 0, None] for word in words[same:]]
        path[-1][1] += n
    yield from leave(1)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all single words and of phrases with ``min_count`` places.

    Phrases have up to ``WORDS`` words. A null language is ``und``, a null text empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_hashes(texts, min_count))
    edges = texts.mapInArrow(_in_batches(lambda rows: _edges(rows, *frequent.value)), "value binary, n bigint")
    # windows meet by language and first two words
    meet = F.hash(F.substring_index(F.col("value").cast("string"), "\0", 3))
    paths = map_rows(
        edges.repartition(meet).sortWithinPartitions("value"), "phrase binary, shortest int, n bigint",
        lambda rows: _flows(rows, min_count),
    )
    parts = F.split(F.col("phrase").cast("string"), "\0")
    paths = saved(paths).select(parts.alias("parts"), "shortest", "n")
    paths = paths.select("parts", "n", F.explode(F.sequence("shortest", F.size("parts") - 1)).alias("words"))
    words = F.array_join(F.slice("parts", 2, F.col("words")), " ")
    found = paths.select(
        F.unhex(F.element_at("parts", 1)).cast("string").alias("lang"),
        F.replace(words, F.lit("A"), F.lit("\0")).alias("phrase"), "words", F.col("n").alias("count"),
    )
    single = found.where("words = 1").groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return single.unionByName(found.where("words > 1"))


def _part(start: str, size: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {size}), ' ')")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much they bind their parts together.

    A phrase of count ``a`` that is cut into parts of counts ``l`` and ``r`` scores
    ``floor(2000000 * a / (l + r))``, at its weakest cut. Phrases that mostly stand within
    one longer phrase are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (words of the language) and ``score``; without texts there are no rows.
    """
    counts = saved(phrase_counts(docs, min_count))
    frequent = counts.where(F.col("count") >= min_count)
    phrases = frequent.where("words > 1").withColumnRenamed("count", "a")

    spans = "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), k -> struct(k, s))))"
    within = phrases.where("words > 2").select("lang", "phrase", "a", F.expr(f"inline({spans})"))
    covered = within.groupBy("lang", _part("k", "s").alias("phrase")).agg(F.max("a").alias("longer"))
    whole = F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20)") < COVERED * F.col("a"))
    own = phrases.join(covered, ["lang", "phrase"], "left").where(whole)

    cuts = own.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part("1", "k"), "right": _part("k + 1", str(WORDS))})
    part = frequent.select("lang", F.col("phrase").alias("part"), "count")
    for side, name in (("left", "l"), ("right", "r")):
        other = part.select("lang", F.col("part").alias(side), F.col("count").alias(name))
        cuts = cuts.join(other, ["lang", side])
    score = F.expr("a * 2000000BD div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    scored = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")
    scored = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    return scored.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that bind their words most strongly, for each language of the stored documents."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
