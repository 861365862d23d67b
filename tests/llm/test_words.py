"""Collocations, spelling groups and edit-sensitive fingerprints against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import order_minhash, phrases, spelling

LOWER = {i: i + 32 for i in range(65, 91)}
COLLOCATION_COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def made_up_texts():
    """Made-up texts in which some phrases recur, some only within longer ones, with odd rows."""
    rng = random.Random(11)
    parts = ["Old Town hall", "old town hall clock", "on the road", "the", "road", "ÉCOLE", "a\0b", "A b", "new york", "x"]
    parts += ["of the", "of the people", "city of the people", "ha ha ha ha ha"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", " "]
    texts = ["".join(rng.choice(parts) + rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    langs = [rng.choice(["en", "en", "de", "", None]) for _ in texts]
    return [*zip(langs, texts), ("en", None), (None, ""), ("fr", "one two"), ("fr", ".,;:!?\n"), ("de", "the " * 5000)]


def brute_collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                for k in range(len(words) - n + 1):
                    counts[lang][tuple(words[k : k + n])] += 1
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("min_count,top,at_once", [(3, 2000, 1 << 19), (30, 5, 1 << 19), (2, 2000, 50)])
def test_collocations(spark, monkeypatch, min_count, top, at_once):
    monkeypatch.setattr(phrases, "WINDOWS_AT_ONCE", at_once)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(4)
    found = phrases.collocations(docs, min_count, top)
    assert found.columns == COLLOCATION_COLUMNS
    assert {t for c, t in found.dtypes if c not in ("lang", "phrase")} == {"bigint"}
    want = brute_collocations(rows, min_count, top)
    assert want and sorted(map(tuple, found.collect())) == want


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_words():
    rng = random.Random(5)
    bases = ["traffic", "junction", "Straße", "signal", "aaaaaa", "vehicles", "élèves", "ÉLÈVES", "banana"]
    words = Counter(lanterns=400, lantern=60, lanten=7)
    for base in bases:
        words[base] += rng.randint(5, 400)
        for _ in range(12):
            k, letter = rng.randrange(len(base) + 1), rng.choice("abstÀÿé÷")
            variant = rng.choice([base[:k] + base[k + 1 :], base[:k] + letter + base[k:], base[:k] + letter + base[k + 1 :]])
            words[variant] += rng.choice([1, 4, 5, 6, 30, 90])
    return words


def brute_groups(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {w: [v for v in words if one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(((-words[v], v) for v in near[w]), default=None)
        form[w] = best[1] if best and -best[0] >= 5 * n else None
    found = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return found


def test_spelling_groups(spark):
    words = made_up_words()
    places = [w for w, n in words.items() for _ in range(n)]
    random.Random(1).shuffle(places)
    texts = [" 1".join(places[k : k + 40]) for k in range(0, len(places), 40)] + [None, "", "12 _ ,", "漢字漢字漢字漢字"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    found = spelling.spelling_groups(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    counts = Counter()
    for w, n in words.items():
        counts[w.translate(LOWER)] += n
    want = brute_groups(counts)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_fingerprints_tell_how_much_was_edited(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    moved = words[300:] + words[:300]
    texts = {
        "same": " ".join(words), "spaced": "\n ".join(words) + " ", "few": " ".join(words[:-30] + ["new"] * 30),
        "half": " ".join(words[:300] + [w + "x" for w in words[300:]]), "moved": " ".join(moved),
        "shuffled": " ".join(rng.sample(words, 600)), "other": " ".join(w + "y" for w in words),
        "null": None, "empty": "", "blank": " \n\t", "one": "word", "repeats": "a a " * 20000, "more": "a a " * 20001,
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("fingerprint", F.lit(1))
    prints = {r["name"]: r["fingerprint_"] for r in order_minhash.fingerprint_documents(docs).collect()}
    assert {len(p) for p in prints.values()} == {order_minhash.POINTS * order_minhash.DIGITS}
    assert prints["same"] == prints["spaced"]
    assert prints["null"] == prints["empty"] == prints["blank"] == "0" * 256 != prints["one"]
    pairs = spark.createDataFrame([(n, prints["same"], p) for n, p in prints.items()], "name string, a string, b string")
    like = {r[0]: r[1] for r in pairs.select("name", order_minhash.likeness("a", "b")).collect()}
    assert like["same"] == 1 and like["few"] > 0.7 > like["half"] > 0.05 > like["other"]  # the square of the shared pairs
    assert like["shuffled"] < 0.1


def test_order_counts_in_fingerprints(spark):
    """Equal pairs of words in another order of the text make other fingerprints."""
    blocks = [[f"b{k}x{j}" for j in range(10)] for k in range(60)]
    turned = [w for block in reversed(blocks) for w in block]
    texts = [(" ".join(w for block in blocks for w in block),), (" ".join(turned),)]
    a, b = [r[0] for r in spark.createDataFrame(texts, "text string").select(order_minhash.order_minhash("text")).collect()]
    same = sum(a[k : k + 4] == b[k : k + 4] for k in range(0, 256, 4)) / 64
    assert same < 0.2  # nine tenths of the pairs are shared


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.collocations(docs).collect() == []
    assert spelling.spelling_groups(docs).collect() == []
    assert order_minhash.fingerprint_documents(docs).collect() == []
