"""Pack tokenized documents into training sequences of several context sizes.

Documents are routed to the smallest context size (tier) that holds them; longer
ones first fill whole sequences of the largest tier. Each tier is packed from the
largest down: a document opens a sequence, and the gap behind it is filled with
the longest shorter documents that fit and then with a piece of one more. Since
tiers are powers of two and gaps are filled exactly, only the last sequence of a
buffer needs padding.

Tasks pack their own documents, a buffer at a time, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from bisect import bisect_right

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_rows, read_table

TIERS = (256, 512, 1024, 2048)
END_ID = 1
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Tokens that a task gathers before it packs them, and tokens of a training step.
BUFFER_TOKENS = 1 << 22
STEP_TOKENS = 1 << 17
#: Longer texts are encoded in parts that end between two words.
PART_CHARS = 1 << 16
BETWEEN_WORDS = re.compile("[A-Za-z](?= [A-Za-z])")

_encodings: dict[str, tiktoken.Encoding] = {}


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    if VOCABULARY not in _encodings:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
        _encodings[VOCABULARY] = tiktoken.Encoding(
            VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
    return _encodings[VOCABULARY]


def token_ids(text: str | None, encoding: tiktoken.Encoding, end_id: int = END_ID) -> np.ndarray:
    """The ids of ``text`` and ``end_id``; the end-of-text mark in a text has its own id."""
    text, at, parts = text or "", 0, []
    while at < len(text):
        cut = BETWEEN_WORDS.search(text, at + PART_CHARS) if len(text) - at > PART_CHARS else None
        until = cut.end() if cut else len(text)
        part = text[at:until]
        parts.append(encoding.encode(part, allowed_special="all") if END_OF_TEXT in part else encoding.encode_ordinary(part))
        at = until
    return np.concatenate([np.array(p, "<u4") for p in [*parts, [end_id]]])


class _Shelf:
    """Pieces of documents not packed yet, by length: (document, start, length)."""

    def __init__(self):
        self.lengths: list[int] = []
        self.pieces: list[tuple[int, int, int]] = []

    def fill(self, pieces):
        self.pieces = sorted(pieces, key=lambda p: p[2])
        self.lengths = [p[2] for p in self.pieces]

    def add(self, piece):
        at = bisect_right(self.lengths, piece[2])
        self.lengths.insert(at, piece[2])
        self.pieces.insert(at, piece)

    def take(self, most: int):
        """The longest piece of at most ``most`` tokens, or None."""
        at = bisect_right(self.lengths, most)
        if not at:
            return None
        self.lengths.pop(at - 1)
        return self.pieces.pop(at - 1)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (tier, pieces), a piece being (document number, start, length).

    Every token of every document is in one piece. All sequences are exactly as
    long as their tier, but for the last one, which may be shorter.
    """
    top, shelf, done = tiers[-1], _Shelf(), []
    rest = []
    for doc, n in enumerate(lengths):
        whole = n - n % top
        done += [(top, [(doc, at, top)]) for at in range(0, whole, top)]
        if n > whole:
            rest.append((doc, whole, n - whole))
    shelf.fill(rest)
    while piece := shelf.take(top):
        tier = next(t for t in tiers if t >= piece[2])
        pieces, gap = [piece], tier - piece[2]
        while gap and (filler := shelf.take(gap)):
            pieces.append(filler)
            gap -= filler[2]
        if gap and shelf.pieces:  # all that is left is longer than the gap
            doc, start, n = shelf.take(top)
            pieces.append((doc, start, gap))
            shelf.add((doc, start + gap, n - gap))
            gap = 0
        if gap and tier > tiers[0]:
            # nothing is left to fill it with: keep a full sequence of the next smaller tier
            tier, room = tier // 2, tier // 2
            kept = []
            for doc, start, n in pieces:
                now = min(n, room)
                if now:
                    kept.append((doc, start, now))
                if n > now:
                    shelf.add((doc, start + now, n - now))
                room -= now
            pieces = kept
        done.append((tier, pieces))
    return done


def _steps(tiers: list[int], step_tokens: int) -> list[int]:
    """A step for each sequence, so that all steps hold about equally many tokens."""
    loads = [(0, k) for k in range(max(1, round(sum(tiers) / step_tokens)))]
    steps = [0] * len(tiers)
    for i in sorted(range(len(tiers)), key=lambda i: -tiers[i]):
        load, k = loads[0]
        heapq.heapreplace(loads, (load + tiers[i], k))
        steps[i] = k
    return steps


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``tokens``, the piece's ids as little-endian unsigned 32-bit
    numbers; ``doc_tokens``, all tokens of the document with its end token;
    ``sequence_id`` and ``offset``, the place; ``tier``, the context size of the
    sequence; ``step_id``, a group of sequences of about ``STEP_TOKENS`` tokens.
    A null or empty text is packed as its end token. Repeated rows are packed
    each by itself.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(rows):
        encoding = _encoding(vocabulary.value)
        base = TaskContext.get().partitionId() << 32
        sequences = steps = size = 0
        held: list[tuple] = []

        def packed():
            nonlocal sequences, steps
            done = pack([len(ids) for _, ids in held])
            groups = _steps([tier for tier, _ in done], STEP_TOKENS)
            for (tier, pieces), step in zip(done, groups):
                offset = 0
                for doc, start, n in pieces:
                    doc_id, ids = held[doc]
                    tokens = ids[start : start + n].tobytes()
                    yield doc_id, start, n, tokens, len(ids), base + sequences, offset, tier, base + steps + step
                    offset += n
                sequences += 1
            steps += max(groups) + 1

        for doc_id, value in rows:
            ids = token_ids(value, encoding, end_id)
            held.append((doc_id, ids))
            size += len(ids)
            if size >= BUFFER_TOKENS:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    return map_rows(
        docs.select("doc_id", text),
        f"doc_id {doc_type}, start bigint, length bigint, tokens binary, doc_tokens bigint,"
        " sequence_id bigint, offset bigint, tier int, step_id bigint",
        run,
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every stored document goes, with a checksum per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "tier", "step_id",
    )
