"""Group the spelling variants of a corpus's words.

Letters are hashed to a few symbols. For every reduced word its whole one-edit
neighbourhood is generated, which is small for so few symbols, and joined with the
reduced vocabulary: words at one edit always meet there, since an edit of a word is one
edit or none of its reduced form. The original words then show whether they are near.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import LOWER, map_rows
from roadpulse.session import saved

#: Maximal runs of these are words; only A-Z are lower-cased.
LETTERS = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
#: A near word that is this many times as frequent is what a rarer word was meant to be.
DOMINANCE = 5
SYMBOLS = "abcdefgh"
#: Different words that a task counts before it passes them on.
WORDS_AT_ONCE = 1 << 19


def _symbol(letter: int) -> str:
    return SYMBOLS[(letter * 0x9E3779B1 >> 15) % len(SYMBOLS)]


REDUCED = {c: _symbol(c) for c in [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its places in all texts, of words with ``MIN_LENGTH`` letters and ``MIN_COUNT`` places."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: Counter[str] = Counter()
        for (text,) in rows:
            held.update(LETTERS.findall((text or b"").translate(LOWER).decode("utf-8", "replace")))
            if len(held) >= WORDS_AT_ONCE:
                yield from ((w, n) for w, n in held.items() if len(w) >= MIN_LENGTH)
                held.clear()
        yield from ((w, n) for w, n in held.items() if len(w) >= MIN_LENGTH)

    counts = map_rows(docs.select(F.col("text").cast("binary")), "word string, n bigint", count)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def neighbourhood(word: str) -> set[str]:
    """``word`` and all that one edit makes of it, as far as it does not sort before ``word``.

    Each of two neighbours is in the neighbourhood of the other, so one side is enough.
    """
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b}
    found |= {a + s + b[1:] for a, b in cuts if b for s in SYMBOLS}
    found |= {a + s + b for a, b in cuts for s in SYMBOLS}
    return {w for w in found if w >= word}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different values of ``word`` at one inserted, deleted or replaced letter, in both orders."""
    reduced = F.translate("word", "".join(map(chr, REDUCED)), "".join(REDUCED.values()))
    words = saved(words.select("word", reduced.alias("reduced")))
    forms = words.select("reduced").distinct()
    around = map_rows(forms, "a string, b string", lambda rows: ((w, n) for (w,) in rows for n in neighbourhood(w)))
    links = around.join(forms.withColumnRenamed("reduced", "b"), "b", "left_semi")
    one, other = (words.select(F.col("word").alias(f"word_{c}"), F.col("reduced").alias(c)) for c in "ab")
    pairs = links.join(one, "a").join(other, "b").where("a < b or word_a < word_b")
    pairs = saved(pairs.where("levenshtein(word_a, word_b, 1) = 1").select("word_a", "word_b"))
    return pairs.toDF("a", "b").unionByName(pairs.toDF("b", "a"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Each frequent word of the texts with the word that it is a variant of.

    ``form`` is the near word with most places (``form_n``; ties: the first in code point
    order) if it has ``DOMINANCE`` times the ``n`` of ``word``, else null; ``root`` is the end
    of the chain of forms, and ``n_near`` the number of near words. Null texts have no words.
    """
    words = saved(word_counts(docs))
    near = near_words(words).join(words.select(F.col("word").alias("b"), "n"), "b")
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "b")).alias("best"))
    best = best.select(F.col("a").alias("word"), "n_near", -F.col("best.col1"), "best.b").toDF("word", "n_near", "form_n", "form")
    found = words.join(best, "word", "left")
    meant = F.col("form_n") >= DOMINANCE * F.col("n")
    found = found.withColumns({
        "form": F.when(meant, F.col("form")), "form_n": F.when(meant, F.col("form_n")),
        "n_near": F.coalesce("n_near", F.lit(0).cast("bigint")),
    })
    found = saved(found)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # every step doubles the links followed; counts grow fivefold with each link, so 32 are never reached
    for _ in range(5):
        onward = roots.toDF("root", "next")
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
