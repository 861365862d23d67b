"""Document quality from line labels of a linear-chain conditional random field.

Every line is labelled good or bad by its own features, those of the lines beside
it and the label of the line before. The forward-backward marginals of the lines,
weighted by their length, make the quality of the document.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.fitting import fit_logistic, held_out, labelled_sample
from roadpulse.llm.texts import free_name, read_table, row_function

SYMBOLS = b"#*$%&|<>!~^={}[]\\_@"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
ENDS = b".!?:;\"')"

#: Score from which a document is good.
CUT = 0.3
FIT_STEPS = 150
#: Documents, whole ones, that a step of the fit looks at; fewer if they reach this many lines.
FIT_DOCUMENTS = 128
LINES_AT_ONCE = 1 << 13


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: its own features, then the first of those of the lines before and after."""
    own = np.zeros((len(lines), 8))
    for row, line in zip(own, lines):
        words, size = line.split(), len(line) or 1
        n = len(words) or 1
        row[:] = (
            (len(line) - len(line.translate(None, SYMBOLS))) / n,
            1 - len(set(words)) / n,
            (len(line) - len(line.translate(None, UPPER))) / size,
            (len(line) - len(line.translate(None, DIGITS))) / size,
            line.rstrip()[-1:] in ENDS and bool(words),
            not words,
            math.log1p(len(words)),
            size / n / 10,
        )
    own[:, :4] = np.minimum(own[:, :4], 3)
    own[:, 7] = np.minimum(own[:, 7], 3)
    before, after = np.zeros((2, len(lines), 3))
    before[1:], after[:-1] = own[:-1, :3], own[1:, :3]
    return np.c_[own, before, after, np.ones(len(lines))]


def good_marginals(scores: list[float], change: list[list[float]]) -> list[float]:
    """The probability that each line is good.

    ``scores`` says by how much each line favours good over bad, and ``change[a][b]``
    how well label b follows label a (0 bad, 1 good).
    """
    (bb, bg), (gb, gg) = [[math.exp(c) for c in row] for row in change]
    lines = [math.exp(max(-30.0, min(30.0, s))) for s in scores]
    forward = []
    bad, good = 1.0, 1.0
    for k, e in enumerate(lines):
        if k:
            bad, good = bad * bb + good * gb, bad * bg + good * gg
        good *= e
        total = bad + good
        bad, good = bad / total, good / total
        forward.append((bad, good))
    marginals, after_bad, after_good = [], 1.0, 1.0
    for (bad, good), e in zip(reversed(forward), reversed(lines)):
        p = good * after_good
        marginals.append(p / (p + bad * after_bad))
        after_bad, after_good = bb * after_bad + bg * e * after_good, gb * after_bad + gg * e * after_good
        total = after_bad + after_good
        after_bad, after_good = after_bad / total, after_good / total
    return marginals[::-1]


def _running_products(steps: np.ndarray) -> np.ndarray:
    """The product of all 2 by 2 matrices up to each one, scaled to a sum of 1."""
    out, k = steps / steps.sum((1, 2), keepdims=True), 1
    while k < len(out):  # each round doubles the matrices covered
        out[k:] = out[:-k] @ out[k:]
        out /= out.sum((1, 2), keepdims=True)
        k *= 2
    return out


def log_slope(
    documents: list[np.ndarray], labels: list[np.ndarray], weights: np.ndarray, change: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The slope of the log-likelihood of some documents' line labels, for ``weights`` and for ``change``.

    All lines form one chain, which forgets what came before at each document's first line.
    """
    features, given = np.concatenate(documents), np.concatenate(labels)
    inside = np.ones(len(given), bool)
    inside[np.cumsum([0, *map(len, documents[:-1])])] = False
    pair = np.exp(change)
    emit = np.c_[np.ones(len(given)), np.exp(np.clip(features @ weights, -30, 30))]
    forward = _running_products(np.where(inside[:, None, None], pair, 1) * emit[:, None, :]).sum(1)
    onward = np.ones((len(given), 2, 2))
    onward[:-1][inside[1:]] = (pair * emit[1:, None, :])[inside[1:]]
    backward = _running_products(onward[::-1].transpose(0, 2, 1)).sum(1)[::-1]
    node = forward * backward
    node /= node.sum(1, keepdims=True)
    both = (forward[:-1, :, None] * pair * (emit[1:] * backward[1:])[:, None, :])[inside[1:]]
    both /= both.sum((1, 2), keepdims=True)
    seen = np.zeros((2, 2))
    np.add.at(seen, (given[:-1][inside[1:]], given[1:][inside[1:]]), 1)
    return features.T @ (given - node[:, 1]), seen - both.sum(0)


def fit_field(documents: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the line features and of the label changes.

    Lines start with their document's label. Half way, lines of bad documents
    that look good to the model are taken for good, since bad documents hold clean
    lines too.
    """
    weights, change = np.zeros(documents[0].shape[1]), np.zeros((2, 2))
    given = [np.full(len(d), label) for d, label in zip(documents, labels)]
    rate = 0.3
    speed = np.zeros(len(weights) + 4)
    moved = np.zeros(len(weights) + 4)
    rng = np.random.default_rng(0)
    for step in range(1, FIT_STEPS + 1):
        if step == FIT_STEPS // 2:
            for k, (features, label) in enumerate(zip(documents, labels)):
                if not label:
                    given[k] = (np.array(good_marginals(list(features @ weights), change.tolist())) > 0.5).astype(int)
                    if given[k].all():
                        given[k][:] = 0
        drawn = rng.integers(0, len(documents), FIT_DOCUMENTS)
        lines = np.cumsum([len(documents[k]) for k in drawn])
        drawn = drawn[: max(1, np.searchsorted(lines, LINES_AT_ONCE, "right"))]
        a, b = log_slope([documents[k] for k in drawn], [given[k] for k in drawn], weights, change)
        slope = np.r_[a, b.ravel()] / lines[len(drawn) - 1] - 1e-3 * np.r_[weights, change.ravel()]
        moved = 0.9 * moved + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        both = rate * (moved / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8) / (1 + step / 50)
        weights, change = weights + both[:-4], change + both[-4:].reshape(2, 2)
    return weights, change


def _summary(lines: list[bytes], weights: np.ndarray, change: list[list[float]]) -> list[float]:
    good = good_marginals((line_features(lines) @ weights).tolist(), change)
    sizes = [len(line) + 1 for line in lines]
    share = sum(p * n for p, n in zip(good, sizes)) / sum(sizes)
    return [math.log((share + 1e-3) / (1 - share + 1e-3))]


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``quality``, from 0 to 1 (``quality_`` if that name is taken).

    Documents from ``CUT`` on are good. ``labels`` has ``doc_id`` and ``quality``; its
    held-out documents are not used. Without labels of both classes every score is
    0. A null or empty text is one empty line.
    """
    name = free_name(docs, "quality")
    texts, weight = labelled_sample(docs, labels, "quality")
    texts = [(t.split(b"\n"), label) for t, label in texts]
    known = np.array([label for _, label in texts])
    if len(set(known)) < 2:
        return docs.withColumn(name, F.lit(0.0))
    weights, change = fit_field([line_features(lines) for lines, _ in texts], [label for _, label in texts])
    change = change.tolist()
    model = fit_logistic(np.array([_summary(lines, weights, change) for lines, _ in texts]), known, CUT, weight)

    def score(text: bytes | None) -> float:
        return model.score(np.array(_summary((text or b"").split(b"\n"), weights, change)))

    return docs.withColumn(name, row_function("double", score)(F.col("text").cast("binary")))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= CUT).cast("int").alias("predicted"),
    )
