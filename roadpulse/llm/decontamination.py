"""Find benchmark passages in training documents.

A benchmark item is cut into windows of consecutive words, and a window is a set
of overlapping shingles that must all stand in a document that contains it. So
one shingle, the rarest in the corpus, is a sufficient prefix: documents are
joined on the windows' rarest shingles only. The shingle's position in its window
then says where the window would start; a window that would not fit in the
document is passed over, and the rest are compared word by word.

The windows of a small benchmark are sent to every task. Those of a large one are
joined by a shuffle with the places in documents where one of its shingles may stand.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Container

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.repeats import marked_cells, signed
from roadpulse.llm.texts import free_name, letter_words, map_rows, read_table, row_function
from roadpulse.session import saved

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
PASSAGES = "struct<n_words:bigint,spans:array<struct<first:bigint,until:bigint>>,item_ids:array<string>>"
#: Most bytes of benchmark text whose windows are sent to every task.
INDEX_BYTES = 4 << 20
#: Bits of a shingle's hash that the table of a larger benchmark's shingles tells apart.
CELL_BITS = 27


def _windows(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """All windows of ``size`` words; the whole of a shorter item, nothing of an empty one."""
    if len(words) <= size:
        return [tuple(words)] if words else []
    return list(zip(*(words[k:] for k in range(size))))


def _occurrences(shingles: Container[tuple[bytes, ...]], sizes: set[int], words: list[bytes]):
    """Start and value of each of ``shingles`` that stands in ``words``."""
    for size in sizes:
        for at, shingle in enumerate(zip(*(words[k:] for k in range(size)))):
            if shingle in shingles:
                yield at, shingle


def _count_shingles(docs: DataFrame, shingles: set[tuple[bytes, ...]], text: str) -> Counter:
    """In how many documents each of the benchmark's shingles stands."""
    sizes = {len(s) for s in shingles}
    known = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(rows):
        found: Counter = Counter()
        for (text,) in rows:
            found.update({s for _, s in _occurrences(known.value, sizes, letter_words(text))})
        for shingle, n in found.items():
            yield b" ".join(shingle), n

    counts = map_rows(docs.select(F.col(text).cast("binary")), "shingle binary, n bigint", count)
    totals = counts.groupBy("shingle").agg(F.sum("n").alias("n")).collect()  # at most len(shingles) rows
    return Counter({tuple(bytes(r.shingle).split()): r.n for r in totals})


def _prefix_index(items: DataFrame, docs: DataFrame, text: str, window_words: int) -> dict:
    """Rarest shingle of each window -> list of (its offset, the window, ids of its items)."""
    holders = defaultdict(set)
    for item_id, item_text in items.toLocalIterator():
        for window in _windows(letter_words(item_text), window_words):
            holders[window].add(item_id)
    cut = {w: _windows(list(w), SHINGLE_WORDS) for w in holders}
    counts = _count_shingles(docs, {s for shingles in cut.values() for s in shingles}, text)
    index = defaultdict(list)
    for window, shingles in cut.items():
        offset = min(range(len(shingles)), key=lambda k: (counts[shingles[k]], k))
        index[shingles[offset]].append((offset, window, frozenset(holders[window])))
    return dict(index)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """The columns of ``docs`` and the struct ``passages`` (``passages_`` if that name is taken).

    Its fields: ``n_words``; ``spans``, the covered stretches as (first word,
    word after the last), apart from each other and in order; and ``item_ids``,
    the items with a window in the document, as strings. Case of A-Z and
    punctuation do not matter. A null text has no words. Items without words are
    never found, and items with a null ``item_id`` are left out. Repeated items
    and rows change nothing. A benchmark of more than ``index_bytes`` is joined by a shuffle,
    with the same result.
    """
    items = (
        benchmark.where("item_id is not null and text is not null")
        .select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
        .distinct()
    )
    found = free_name(docs, "passages")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > index_bytes:
        return _joined(docs, items, text, window_words, found)
    index = _prefix_index(items, docs, text, window_words)
    match = _matcher(docs.sparkSession.sparkContext.broadcast(index), {len(s) for s in index})
    return docs.withColumn(found, row_function(PASSAGES, match)(F.col(text).cast("binary")))


def _matcher(known, sizes: set[int]):
    """A function that finds the passages of a text."""

    def match(text: bytes | None) -> dict:
        index, words = known.value, letter_words(text)
        hit, items = set(), set()
        for at, shingle in _occurrences(index, sizes, words):
            for offset, window, ids in index[shingle]:
                first = at - offset
                if 0 <= first <= len(words) - len(window) and (
                    tuple(words[first : first + len(window)]) == window
                ):
                    hit.add((first, first + len(window)))
                    items |= ids
        return _passages(words, hit, items)

    return match


def _passages(words: list[bytes], hit: set[tuple[int, int]], items: set[str]) -> dict:
    return {"n_words": len(words), "spans": _merge(hit), "item_ids": sorted(items)}


def _mark(shingle: tuple[bytes, ...]) -> int:
    return signed(xxhash.xxh3_64_intdigest(b" ".join(shingle)))


def _joined(docs: DataFrame, items: DataFrame, text: str, window_words: int, found: str) -> DataFrame:
    """:func:`find_benchmark_passages` by a join on the windows' rarest shingles.

    Texts go by their digest, so copies share one result. Only a place whose shingle the
    benchmark may hold is shuffled, with the words around it that a window could cover.
    """
    def cut(rows):
        for item_id, item_text in rows:
            for window in set(_windows(letter_words(item_text), window_words)):
                yield b" ".join(window), item_id

    def shingles(rows):
        for (window,) in rows:
            for offset, shingle in enumerate(_windows(window.split(), SHINGLE_WORDS)):
                yield window, offset, _mark(shingle), len(shingle)

    def places(rows):
        bits = known.value
        for digest, body in rows:
            words = letter_words(body)
            for size in sizes:
                for at in range(len(words) - size + 1):
                    mark = _mark(words[at : at + size])
                    cell = (mark & (1 << 64) - 1) >> 64 - CELL_BITS
                    if bits[cell >> 3] >> (cell & 7) & 1:
                        start = max(0, at - window_words + 1)
                        yield digest, mark, at, start, b" ".join(words[start : at + window_words])

    def compare(rows):
        for digest, at, start, around, window, offset, ids in rows:
            first, words = at - offset, window.split()
            if first >= start and around.split()[first - start : first - start + len(words)] == words:
                yield digest, first, first + len(words), ids

    def finish(body: bytes | None, spans: list[dict] | None, ids: list[str] | None) -> dict:
        return _passages(letter_words(body), {(s["first"], s["until"]) for s in spans or ()}, set(ids or ()))

    windows = saved(map_rows(items, "window binary, item_id string", cut))
    held = windows.groupBy("window").agg(F.collect_set("item_id").alias("ids"))
    parts = saved(map_rows(
        windows.select("window").distinct(), "window binary, offset int, mark bigint, size int", shingles
    ))
    sizes = [r.size for r in parts.select("size").distinct().collect()]  # SHINGLE_WORDS at most
    known = docs.sparkSession.sparkContext.broadcast(marked_cells(parts, "mark", CELL_BITS))

    digest = free_name(docs, "digest")
    keyed = docs.withColumn(digest, F.sha2(F.col(text).cast("binary"), 256))
    stands = saved(map_rows(
        keyed.select(digest, F.col(text).cast("binary")),
        "digest string, mark bigint, at bigint, start bigint, around binary", places,
    ))
    # A window with a shingle that stands nowhere stands nowhere itself: the smallest count is then null.
    counts = stands.groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    prefixes = (
        parts.join(counts, "mark", "left")
        .groupBy("window").agg(F.min(F.struct("n", "offset", "mark")).alias("rarest"))
        .where("rarest.n is not null")
        .join(held, "window")
        .select("window", "ids", "rarest.offset", "rarest.mark")
    )
    passages = map_rows(
        stands.join(prefixes, "mark").select("digest", "at", "start", "around", "window", "offset", "ids"),
        "digest string, first bigint, until bigint, ids array<string>", compare,
    )
    spans, ids = free_name(keyed, "spans"), free_name(keyed, "ids")
    by_text = saved(
        passages.groupBy(F.col("digest").alias(digest)).agg(
            F.collect_set(F.struct("first", "until")).alias(spans), F.array_distinct(F.flatten(F.collect_set("ids"))).alias(ids)
        )
    )
    done = row_function(PASSAGES, finish)(F.col(text).cast("binary"), F.col(spans), F.col(ids))
    return keyed.join(by_text, digest, "left").select(*docs.columns, done.alias(found))


def _merge(spans: set[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for first, until in sorted(spans):
        if merged and first <= merged[-1]["until"]:
            merged[-1]["until"] = max(until, merged[-1]["until"])
        else:
            merged.append({"first": first, "until": until})
    return merged


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document repeats benchmark items, and which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["until"] - s["first"])
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("passages.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.item_ids"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
