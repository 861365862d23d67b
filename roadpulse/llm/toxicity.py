"""Toxic documents by compression distance.

Two zstandard dictionaries are put together from labelled text. Both hold a little
ordinary text, the toxic one also beginnings of words that toxic text has far more
often. A window of a text that compresses shorter with the toxic dictionary holds
such words; rare ones, and toxic passages in ordinary words, give no gain. The gains of all windows of a document give
a score, with its threshold calibrated on labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.fitting import fit_logistic, held_out, labelled_sample
from roadpulse.llm.texts import LOWER, free_name, read_table, row_function

WINDOW_WORDS = 8
#: Ordinary text that both dictionaries hold.
SHARED_BYTES = 512
#: A piece goes into the toxic dictionary if this share and number of toxic
#: samples have it, and that many times the share of ordinary samples.
MIN_TOXIC_SHARE = 0.01
MIN_TOXIC_SAMPLES = 4
MIN_RATIO = 20
PIECE_BYTES = range(4, 13)


def _windows(text: bytes) -> list[bytes]:
    words = text.translate(LOWER).split()
    return [b" ".join((b"", *words[k : k + WINDOW_WORDS], b"")) for k in range(0, len(words), WINDOW_WORDS)]


def _pieces(text: bytes) -> set[bytes]:
    """Beginnings of words, the space before them included."""
    words = {b" " + w + b" " for w in text.translate(LOWER).split()}
    return {w[:k] for w in words for k in PIECE_BYTES if k <= len(w)}


def train_dictionaries(texts: list[tuple[bytes, int]]) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary.

    Both share a stretch of ordinary text; the toxic one starts with the pieces
    that toxic samples have far more often. Equal texts count once.
    """
    samples = [list({t for t, label in texts if label == value}) for value in (0, 1)]
    ordinary, toxic = (Counter(p for t in sample for p in _pieces(t)) for sample in samples)
    n_ordinary, n_toxic = len(samples[0]) + 1, len(samples[1]) + 1
    telling: list[bytes] = []
    for piece in sorted(toxic, key=lambda p: (len(p), p)):
        share = toxic[piece] / n_toxic
        if (
            share >= MIN_TOXIC_SHARE
            and toxic[piece] >= MIN_TOXIC_SAMPLES
            and share >= MIN_RATIO * (ordinary[piece] + 0.5) / n_ordinary
            and not piece.startswith(tuple(telling))
        ):
            telling.append(piece)
    whole = []
    for piece in telling:  # as far as nearly all samples that have it go on alike
        while True:
            longer = max((piece + bytes([b]) for b in range(256)), key=lambda p: toxic[p])
            if toxic[longer] < 0.9 * toxic[piece]:
                break
            piece = longer
        whole.append(piece)
    shared = b"".join(w for t in sorted(samples[0])[::7] for w in _windows(t)[:1])[:SHARED_BYTES]
    return b"".join(whole) + shared, shared


class CompressionGain:
    """How much shorter windows get with the toxic dictionary than with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        params = zstandard.ZstdCompressionParameters.from_level(
            1, source_size=256, dict_size=len(toxic), strategy=zstandard.STRATEGY_GREEDY, min_match=4,
            search_log=4, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compressors = []
        for content in (toxic, ordinary):
            known = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=params)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=params))
        # text of the dictionaries before each window: a block that does not shrink would be stored as it is
        self.lead = ordinary[100:148]

    def features(self, text: bytes | None) -> list[float]:
        toxic, ordinary = (c.compress for c in self.compressors)
        windows = [self.lead + w for w in _windows(text or b"")]
        gains = [len(ordinary(w)) - len(toxic(w)) for w in windows]
        root = math.sqrt(len(gains) or 1)
        return [
            float(max(gains, default=0)), sum(g for g in gains if g > 1) / root,
            sum(g for g in gains if g > 2) / root, sum(gains) / root, math.log(root),
        ]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``toxicity``, from 0 to 1 (``toxicity_`` if that name is taken).

    0.5 is the calibrated threshold. ``labels`` has ``doc_id`` and ``toxic``; its
    held-out documents are not used. Without labels of both classes every score is
    0. A null text counts as empty and is scored like any other.
    """
    name = free_name(docs, "toxicity")
    texts, weight = labelled_sample(docs, labels, "toxic")
    if len({label for _, label in texts}) < 2:
        return docs.withColumn(name, F.lit(0.0))
    # the dictionaries see one half of the sample, the threshold is set on the other
    contents = train_dictionaries(texts[::2])
    gain = CompressionGain(*contents)
    model = fit_logistic(
        np.array([gain.features(t) for t, _ in texts[1::2]]),
        np.array([label for _, label in texts[1::2]]),
        weight=weight,
    )
    made: list[CompressionGain] = []  # compressors cannot be sent, so each task makes its own

    def score(text: bytes | None) -> float:
        if not made:
            made.append(CompressionGain(*contents))
        return model.score(np.array(made[0].features(text)))

    return docs.withColumn(name, row_function("double", score)(F.col("text").cast("binary")))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
