"""Fingerprints of texts by Order MinHash, which tell how much editing lies between two texts.

Every pair of neighbouring words is numbered by its occurrence, so a repeated pair counts
as often as it stands there. The numbered pairs lie on a ring by their hash. From each of
``POINTS`` even points of the ring on, the ``TAKEN`` nearest are selected, put back into
the order of the text and hashed together. Two texts agree at a point if they have the
same words there in the same order, so moved text costs as much as changed text.

All of it is SQL functions over arrays. A lambda over a one-element array holds a value
that later steps use many times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import free_name

POINTS = 64
TAKEN = 2
#: Hexadecimal digits of a fingerprint for each point.
DIGITS = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbered(words: Column) -> Column:
    """(hash, place) of each pair of neighbouring words, by hash; repeats of a pair have hashes of their own."""
    pairs = F.transform(words, lambda w, k: F.struct(F.xxhash64(w, F.get(words, k + 1)).alias("h"), k.alias("at")))

    def is_repeat(pairs: Column) -> Callable[[Column, Column], Column]:
        return lambda p, k: p["h"].eqNullSafe(F.get(pairs, k - 1)["h"])

    def number(repeats: Column) -> Column:
        """Hash each repeat with how many of its like come before it."""
        starts = F.concat(F.filter(F.sequence(F.lit(0), F.size(repeats) - 1), lambda k: (
            ~F.get(repeats, k)["h"].eqNullSafe(F.get(repeats, k - 1)["h"])
        )), F.array(F.size(repeats)))
        counts = _let(starts, lambda s: F.flatten(F.transform(
            F.slice(s, 1, F.size(s) - 1), lambda first, k: F.sequence(F.lit(1), F.get(s, k + 1) - first)
        )))
        return F.zip_with(repeats, counts, lambda p, n: F.struct(F.xxhash64(p["h"], n).alias("h"), p["at"].alias("at")))

    def split(pairs: Column) -> Column:
        first = F.filter(pairs, lambda p, k: ~is_repeat(pairs)(p, k))
        return _let(F.filter(pairs, is_repeat(pairs)), lambda repeats: F.when(F.size(repeats) == 0, pairs).otherwise(
            F.sort_array(F.concat(first, number(repeats)))
        ))

    return _let(F.sort_array(pairs), split)


def order_minhash(text: str | Column) -> Column:
    """The fingerprint of a text: ``POINTS`` times ``DIGITS`` hexadecimal digits.

    Words are what white space parts. A null text is empty; a text without words has a
    fingerprint of zeros, and one of a single word that of this word.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def points(ring: Column) -> Column:
        size = F.size(ring)

        def arc(at: Column) -> Column:
            """Which point is the first one not after the pair at ``at``."""
            return (F.shiftright(F.get(ring, at)["h"], 65 - POINTS.bit_length()) + POINTS // 2).cast("int")

        # each pair that is the first of its arc is also the nearest one for the empty arcs before it
        firsts = F.filter(F.sequence(F.lit(0), size - 1), lambda k: (k == 0) | (arc(k) != arc(k - 1)))
        nearest = _let(firsts, lambda firsts: F.flatten(F.transform(firsts, lambda at, k: F.array_repeat(
            at, arc(at) - F.when(k == 0, F.lit(-1)).otherwise(arc(F.get(firsts, k - 1)))
        ))))

        def mark(at: Column) -> Column:
            taken = F.transform(F.sequence(F.lit(0), F.lit(TAKEN - 1)), lambda k: _let(
                F.get(ring, (at + k) % size), lambda p: F.struct(p["at"], p["h"])
            ))
            in_order = F.transform(F.sort_array(taken), lambda p: p["h"])
            return F.lpad(F.hex(F.xxhash64(in_order).bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0")

        return _let(nearest, lambda nearest: F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda k: mark(F.coalesce(F.get(nearest, k), F.lit(0)))
        ), ""))

    none = F.lit("0" * POINTS * DIGITS)
    return _let(words, lambda words: F.when(F.size(words) == 0, none).otherwise(_let(_numbered(words), points)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of points, from 0 to 1, at which two fingerprints agree."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    size = F.lit(DIGITS)
    same = F.filter(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda k: (
        F.substr(a, k * DIGITS + 1, size) == F.substr(b, k * DIGITS + 1, size)
    ))
    return F.size(same) / POINTS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``fingerprint`` (``fingerprint_`` if that name is taken), row by row."""
    return docs.withColumn(free_name(docs, "fingerprint"), order_minhash("text"))
