"""Labelled samples and small logistic models, fitted on the driver."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import LOWER

#: Labelled documents of each class that a model is fitted on, and the longest of them in bytes.
SAMPLE_ROWS = 2500
SAMPLE_TEXT_BYTES = 1 << 17
#: Most bytes of text in a sample: texts that would exceed it are passed over.
SAMPLE_BYTES = 1 << 27


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all documents whose labels no model may see."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS
) -> tuple[list[tuple[bytes, int]], float]:
    """Up to ``rows`` texts of each class with their label, never of held-out documents.

    Also returns how many labelled documents of class 0 a sampled one stands for,
    for each that a sampled one of class 1 stands for.

    Rows are taken in the order of a hash of ``doc_id``, so the sample is the same
    on every run. Rows with a null label or text are passed over.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where(~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).dropDuplicates(["doc_id"]).orderBy(order).limit(rows)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).select("doc_id", "text")
    found = texts.join(F.broadcast(picked), "doc_id").orderBy(order)  # 2 * rows at most
    texts = _one_of_each_family(_within(SAMPLE_BYTES, ((r.text.encode(), r.label) for r in found.toLocalIterator())))
    all_of = {r.label: r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    stands_for = [all_of.get(k, 0) / max(1, sum(label == k for _, label in texts)) for k in (0, 1)]
    return texts, stands_for[0] / (stands_for[1] or 1.0)


def _within(limit: int, texts: Iterable[tuple[bytes, int]]) -> Iterator[tuple[bytes, int]]:
    """Those of ``texts`` that together have ``limit`` bytes at most, in their order."""
    for text, label in texts:
        if len(text) <= limit:
            limit -= len(text)
            yield text, label


def _one_of_each_family(texts: Iterable[tuple[bytes, int]]) -> list[tuple[bytes, int]]:
    """``texts`` without near copies of earlier ones, so that a much copied text has one vote.

    Two texts are near copies if they share one of four minimum hashes of five-word shingles.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for text, label in texts:
        words = text.translate(LOWER).split()
        shingles = {b" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
        hashes = np.array([xxhash.xxh3_64_intdigest(s) for s in shingles], np.uint64)
        marks = {(k, int((hashes * np.uint64(2 * k + 1) ^ hashes >> np.uint64(7 * k + 1)).min())) for k in range(4)}
        if not marks & seen:
            kept.append((text, label))
        seen |= marks
    return kept


@dataclass
class Logistic:
    """A logistic model over standardised features, with its cut moved to ``cut``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> np.ndarray:
        z = (np.atleast_2d(features) - self.mean) / self.scale
        return z @ self.weights[:-1] + self.weights[-1]

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(features)[0] + self.shift)))))


def fit_logistic(features: np.ndarray, labels: np.ndarray, cut: float = 0.5, weight: float = 1.0) -> Logistic:
    """Fit by Newton steps, then move the score so that ``cut`` parts the classes best (by F1).

    ``weight`` is how much a row of class 0 counts beside one of class 1 for the cut.
    """
    model = Logistic(features.mean(0), features.std(0) + 1e-9, np.zeros(features.shape[1] + 1))
    x = np.c_[(features - model.mean) / model.scale, np.ones(len(features))]
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * model.weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        model.weights = model.weights + np.linalg.solve(curve, slope)
    margins = x @ model.weights
    order = np.argsort(-margins)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (hits + weight * np.cumsum(1 - labels[order]) + labels.sum())
    at = int(np.argmax(f1))
    between = (margins[order[at]] + margins[order[min(at + 1, len(order) - 1)]]) / 2
    model.shift = math.log(cut / (1 - cut)) - between
    return model
