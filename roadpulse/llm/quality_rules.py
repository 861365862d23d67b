"""Line-first quality rules.

Every line is judged on its own: one that consists to a good part of symbol noise,
navigation bars, boilerplate notices or stuttering fails. Failed lines are cut,
and a document that loses too large a share of its text is rejected, as is one
that is too short or repeats itself. Only built-in SQL functions are used, so
the rules run inside the JVM in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.texts import SPACE_CLASS, read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected when over this share of its word characters stood in failed lines.
MAX_LOST_SHARE = 0.5

#: Bits that hold a window's place in a text beside its shortened hash.
PLACE_BITS = 24

SYMBOLS = r"[#*$%&|<>]"

#: A line is suspected when any of these is found in it.
LINE_RULES = {
    # words with runs of symbols or exclamation marks hung on them, three times in a line
    "punctuation": r"(?:[#*$%&!?~^=]{2,}[^#*$%&!?~^=]++){2}[#*$%&!?~^=]{2,}",
    # entries of a menu or breadcrumb trail, set apart by bars, bullets or arrows
    "navigation": r"(?:[|·•»>] [^|·•»>]*+){3}",
    # one word four times in a row
    "stutter": r"(?<!\S)(\S++)(?: \1(?!\S)){3}",
    # notices that pages add around their text
    "boilerplate": r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)"
    r"|accept (?:all )?cookies|enable javascript|subscribe to our newsletter|lorem ipsum)\b",
}

#: A suspected line fails when noise makes up this share of its characters, so that
#: one slip or one mention does not cost a long paragraph.
MIN_NOISE_SHARE = 0.3

#: What counts as noise in a suspected line. Entries of a menu are short; prose between two bars is none.
NOISE = "|".join([
    r"(?:[|·•»>] [^|·•»>]{0,80}+){3,}+",
    r"(?<!\S)(\S++)(?: \1(?!\S)){3,}+",
    LINE_RULES["boilerplate"].replace("(?i)", "(?i:") + ")",
])
#: Words with symbols hung on them count only where the punctuation rule finds enough of them.
MARKED_WORD = r"(?<![^\s#*$%&!?~^=])[^\s#*$%&!?~^=]*+[#*$%&!?~^=]{2,}+"


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each value and the next one; the last value meets null."""
    return F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), combine)


def _neighbours(ordered: Column, equal: Callable, place: Callable) -> Column:
    """The places of those members of ``ordered`` that equal the one before or after."""
    pairs = _let(ordered, lambda o: _pairs(o, lambda a, b: F.when(equal(a, b), F.array(place(a), place(b)))))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))


def _repeated_words(windows: Column) -> Column:
    """Words covered by the 3-word windows whose hash occurs twice or more.

    Sorting puts equal windows side by side. Numbers of 40 hash bits and the
    place sort fast and leave few windows, which are then sorted by their whole
    hash. The starts found count three words each, less overlap.
    """
    places = F.lit((1 << PLACE_BITS) - 1).cast("bigint")
    short = F.sort_array(
        F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(places)).bitwiseOR(i.cast("bigint")))
    )
    likely = F.when(
        F.size(windows) <= 1 << PLACE_BITS,
        _neighbours(
            short,
            lambda a, b: a.bitwiseAND(F.bitwise_not(places)) == b.bitwiseAND(F.bitwise_not(places)),
            lambda a: a.bitwiseAND(places).cast("int"),
        ),
    ).otherwise(F.sequence(F.lit(0), F.size(windows) - 1))
    whole = F.sort_array(F.transform(likely, lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("i"))))
    starts = F.sort_array(_neighbours(whole, lambda a, b: a.h == b.h, lambda a: a.i))
    steps = _let(starts, lambda s: _pairs(s, lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _windows(words: Column) -> Column:
    """A hash for every three consecutive words."""
    return F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _fails(line: Column) -> Column:
    suspected = F.lit(False)
    for rule in LINE_RULES.values():
        suspected = suspected | line.rlike(rule)
    rest = F.when(
        line.rlike(LINE_RULES["punctuation"]), F.regexp_replace(line, f"{NOISE}|{MARKED_WORD}", "")
    ).otherwise(F.regexp_replace(line, NOISE, ""))
    return suspected & (F.length(rest) <= (1 - MIN_NOISE_SHARE) * F.length(line))


def judge_quality(docs: DataFrame, verdict: str = "verdict", kept_only: bool = False) -> DataFrame:
    """``docs``, or those of them that are kept, with one more column, the struct ``verdict``.

    Its fields: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in 3-word windows that the text holds
    twice or more, told apart by a 64-bit hash), ``n_failed_lines``,
    ``lost_share``, ``base_failed``, ``kept`` and ``clean_text`` (the lines
    that passed). A null text counts as empty: it has no words and is
    rejected. Rows are judged one by one, so repeated rows get equal verdicts.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    by_word = _let(
        _words(t),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _word_chars(w).cast("long").alias("word_chars"),
            _let(
                _windows(w),
                lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _repeated_words(h)).otherwise(0),
            ).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = _let(
        F.split(t, "\n", -1),
        lambda lines: _let(
            F.filter(lines, lambda line: ~_fails(line)),
            lambda passed: F.struct(
                _let(F.filter(lines, _has_word), lambda full: F.size(full) - F.size(F.array_distinct(full)))
                .cast("long").alias("n_dup_lines"),
                (F.size(lines) - F.size(passed)).cast("long").alias("n_failed_lines"),
                F.array_join(passed, "\n").alias("clean_text"),
            ),
        ),
    )

    def judged(w: Column, n: Column) -> Column:
        kept_chars = F.length(F.regexp_replace(n.clean_text, SPACE_CLASS + "+", ""))
        lost = F.when(w.word_chars > 0, 1 - kept_chars / w.word_chars).otherwise(0.0)
        failed = (w.n_words < MIN_WORDS) | (100 * w.n_repeat_words > MAX_REPEATED_PERCENT * w.n_words)
        return F.struct(
            w.n_words.alias("n_words"),
            w.word_chars.alias("word_chars"),
            (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            n.n_dup_lines.alias("n_dup_lines"),
            w.n_repeat_words.alias("n_repeat_words"),
            n.n_failed_lines.alias("n_failed_lines"),
            lost.alias("lost_share"),
            failed.alias("base_failed"),
            (~failed & (lost <= MAX_LOST_SHARE)).alias("kept"),
            n.clean_text.alias("clean_text"),
        )

    found = _let(by_word, lambda w: _let(by_line, lambda n: judged(w, n)))
    if kept_only:
        # exploded rather than filtered: a filter on the verdict would compute it a second time
        found = F.explode(F.filter(F.array(found), lambda v: v.kept))
    return docs.select(*docs.columns, found.alias(verdict))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every stored document."""
    docs = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    v = F.col("verdict")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.select(
        "doc_id", *[v[n].alias(n) for n in [*names, "base_failed", "kept", "n_failed_lines", "lost_share"]]
    )
