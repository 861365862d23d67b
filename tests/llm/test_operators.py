"""Corpus operators against brute-force versions on small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from roadpulse.llm import (
    chunk_dedup,
    decontamination,
    fitting,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    repeated_bytes,
    repeats,
)
from roadpulse.llm.components import connected_components
from roadpulse.llm.line_quality import fit_field, good_marginals, log_slope, score_quality
from roadpulse.llm.texts import ids_and_texts
from roadpulse.llm.toxicity import score_toxicity

LOWER = {i: i + 32 for i in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def made_up_texts():
    """Random texts with copies, shared lines and passages, and odd ones: null, empty, blank, short."""
    rng = random.Random(4)
    words = [rng.choice("Der aß on the ou É It rr lly x1 s' of, end.".split()) + str(k % 7) * (k % 3) for k in range(60)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, passage = text(14), text(90)
    texts = [text(rng.randint(1, 160)) + "\n" + text(8) for _ in range(40)]
    texts += [t + "\n" + shared.upper() + " \n" + shared for t in texts[:6]]
    texts += [text(20) + passage + text(30), passage * 2, texts[3], texts[3], texts[3].replace("on", "no", 1)]
    return [*texts, None, "", " \n\t\n", "Ä", "one two", "😀" * 9, "😀" * 10, "😀" * 10, "x " * 3000]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, one of which has a name that operators use."""
    rows = [(i, t, "kept as it is", i) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, surplus string, passages long").repartition(5)


def test_quality_measures(docs, texts):
    want = {}
    for i, t in texts:
        words = SPACED.findall(t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + d for k, w in enumerate(windows) if w in often for d in range(3)}
        lines = [x for x in (t or "").split("\n") if SPACED.search(x)]
        want[i] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
            len(lines) - len(set(lines)), len(covered),
        )
    found = quality_rules.judge_quality(docs).collect()
    assert {r.doc_id: tuple(r.verdict)[:5] for r in found} == want
    assert all(r.surplus == "kept as it is" for r in found)
    assert not next(r for r in found if r.text is None).verdict.kept


@pytest.mark.parametrize(
    "line, passes",
    [
        ("A plain line of prose, with commas - and one dash.", True),
        ("Home | News | Sport | Contact", False),
        ("this*** line&&& is$$$ all%%% symbols###", False),
        ("buy buy buy buy now", False),
        ("Read our Privacy Policy", False),
    ],
)
def test_line_rules(spark, line, passes):
    prose = " ".join(f"word{k}" for k in range(60))
    row = quality_rules.judge_quality(spark.createDataFrame([(1, f"{prose}\n{line}")], "doc_id int, text string")).first()
    assert row.verdict.kept and row.verdict.clean_text == (f"{prose}\n{line}" if passes else prose)


@pytest.mark.parametrize(
    "noise",
    ["de de de de", "our privacy policy", "**one** and **two**", "a > b, b > c and c > d", "Home | News | Sport | Contact"],
)
def test_long_lines_outweigh_a_little_noise(spark, noise):
    prose = " ".join(f"word{k}" for k in range(120))
    rows = [(1, f"{prose} {noise} {prose.upper()}"), (2, f"{prose}\n{' '.join([noise] * 9)}")]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert found[0].verdict.kept and found[0].verdict.clean_text == rows[0][1]
    assert found[1].verdict.clean_text == prose


def test_line_dedup(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: tuple(r.lines) for r in found} == want
    # a filter far too small only sends more lines to the exact step
    full = line_dedup.surplus_units(docs, line_dedup.line_keys)
    tiny = line_dedup.surplus_units(docs, line_dedup.line_keys, filter_bits=1 << 10)
    rows = lambda df: {r.doc_id: set(r.surplus) for r in df.collect()}
    assert rows(full) == rows(tiny) != {}


@pytest.mark.parametrize("segment_text,filter_bits", [(1 << 23, 1 << 28), (1 << 12, 1 << 28), (1 << 12, 1 << 16), (50, 1 << 10)])
def test_repeat_filter_of_any_size(docs, texts, monkeypatch, segment_text, filter_bits):
    monkeypatch.setattr(repeats, "SEGMENT_TEXT", segment_text)
    held = Counter(key for _, t in texts for key in set(line_dedup.line_keys((t or "").encode())))
    bits = repeats.seen_twice(ids_and_texts(docs), line_dedup.line_keys, filter_bits)
    size = sum(len((t or "").encode()) for _, t in texts)
    assert size <= len(bits) * segment_text < max(2 * size, segment_text + 1)
    assert bits.size * 8 <= max(filter_bits, 8 * len(bits))
    passed = repeats.maybe_repeated(bits, np.array([xxhash.xxh3_64_intdigest(k) for k in held], np.uint64))
    assert all(p for p, n in zip(passed, held.values()) if n > 1)
    if filter_bits > 1 << 10:
        assert sum(passed) <= sum(n > 1 for n in held.values()) + 2
    full = {r.doc_id: set(r.surplus) for r in line_dedup.surplus_units(docs, line_dedup.line_keys, filter_bits).collect()}
    keepers = {k: min(i for i, t in texts if k in line_dedup.line_keys((t or "").encode())) for k, n in held.items() if n > 1}
    want = defaultdict(set)
    for i, t in texts:
        for k in line_dedup.line_keys((t or "").encode()):
            if keepers.get(k, i) < i:
                want[i].add(repeats.signed(xxhash.xxh3_64_intdigest(k)))
    assert full == want


def _fingerprint(text):
    words = SPACED.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: _fingerprint(t) for i, t in texts}
    roots = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    roots[a] = roots[b] = min(roots[a], roots[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], roots[i]) for i in prints}


def test_near_dedup_keeps_null_and_shared_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, b), (4, c), (4, c), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, corpus_pipeline.near_dedup(spark, docs, "").collect()))
    assert found == Counter([(1, a), (1, b), (4, c), (None, d), (None, a)])


def test_close_pairs_connect_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that cells are dealt out in pairs of blocks
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)})
    rows = [(k, near_duplicates.signed(p)) for k, p in enumerate(prints)]
    links = near_duplicates.close_pairs(spark.createDataFrame(rows, "node long, print long"))
    found = dict(map(tuple, connected_components(links).collect()))
    group = list(range(len(prints)))
    near = [[j for j in group if (prints[i] ^ prints[j]).bit_count() <= 3] for i in group]
    while (new := [min(group[j] for j in n) for n in near]) != group:
        group = new
    assert [found.get(k, k) for k in range(len(prints))] == group


def test_connected_components_of_a_chain(spark):
    pairs = [(k + 1, k) for k in range(40)] + [(90, 91), (91, 90), (95, 95)]
    found = connected_components(spark.createDataFrame(pairs, "a int, b int"))
    assert dict(map(tuple, found.collect())) == {k: 0 for k in range(1, 41)} | {91: 90}


def test_decontamination(spark, docs, texts):
    some = [LETTERS.findall((t or "").translate(LOWER)) for _, t in texts]
    items = [(1, " ".join(some[2][3:30])), (2, "ONE; two!"), (3, "never seen here"), (4, None), (5, "--"), (None, "one"), (10, "one two")]
    windows = defaultdict(set)
    for item, t in items:
        words = LETTERS.findall((t or "").translate(LOWER))
        if item is not None and words:
            for k in range(max(1, len(words) - 9)):
                windows[tuple(words[k : k + 10])].add(str(item))
    want = {}
    for (i, _), words in zip(texts, some):
        hit, ids = set(), set()
        for k in range(len(words)):
            for w, held in windows.items():
                if tuple(words[k : k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    ids |= held
        want[i] = (len(words), len(hit), sorted(ids))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for size in (1 << 20, 20):  # sent to every task, and joined by a shuffle
        found = decontamination.find_benchmark_passages(docs, benchmark, index_bytes=size).collect()
        got = {r.doc_id: (r.passages_.n_words, sum(s.until - s.first for s in r.passages_.spans), list(r.passages_.item_ids)) for r in found}
        assert got == want


def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        parts = sorted(pieces[i], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert np.frombuffer(b"".join(p.tokens for p in parts), "<u4").tolist() == ids
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts) <= parts[0].tier


def test_packed_sequences_are_full():
    lengths = [random.Random(2).randint(1, 5000) for _ in range(500)]
    done = packing.pack(lengths)
    assert sum(n for _, pieces in done for _, _, n in pieces) == sum(lengths)
    assert sum(tier != sum(n for _, _, n in pieces) for tier, pieces in done) <= 1


@pytest.mark.parametrize("crowded", [repeated_bytes.CROWDED, 2])
def test_repeated_strings(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_bytes, "CROWDED", crowded)
    length = 60
    data = {i: (t or "").encode() for i, t in texts}
    places = defaultdict(list)
    for i, t in data.items():
        for k in range(len(t) - length + 1):
            places[t[k : k + length]].append((i, k))
    for keep_first in (False, True):
        want = {}
        for i, t in data.items():
            gone = set()
            for k in range(len(t) - length + 1):
                held = places[t[k : k + length]]
                if len(held) > 1 and not (keep_first and min(held) == (i, k)):
                    gone |= set(range(k, k + length))
            want[i] = (len(t), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(t) if k not in gone))
        found = repeated_bytes.drop_repeated_strings(docs, length, keep_first).collect()
        assert {r.doc_id: (*tuple(r.repeats)[:3], bytes(r.repeats.clean)) for r in found} == want


def test_previous_factors():
    rng = random.Random(6)
    for _ in range(50):
        content = sorted(rng.choice([b"a", b"b", b"c", b"dd"]) for _ in range(rng.randint(1, 12)))
        place = np.array(rng.sample(range(40), len(content)))
        equal, earlier = repeated_bytes.previous_factors(content, place)
        for k, text in enumerate(content):
            others = [place[j] for j, other in enumerate(content) if other == text and j != k]
            assert equal[k] == bool(others) and earlier[k] == any(other < place[k] for other in others)


def test_chunks_keep_first_copies(docs, texts):
    seen, want = set(), {}
    for i, t in texts:  # in the order of doc_id
        parts = chunk_dedup.chunks((t or "").encode())
        assert b"".join(parts) == (t or "").encode()
        gone = 0
        for p in parts:
            gone += len(p) >= chunk_dedup.MIN_CHUNK and p in seen
            seen |= {p}
        want[i] = (len(parts), gone)
    found = chunk_dedup.drop_repeated_chunks(docs, filter_bits=1 << 20).collect()
    assert {r.doc_id: (r.chunks.n_chunks, r.chunks.n_removed) for r in found} == want


def test_whole_copies_leave_no_scraps(spark, texts):
    rows = [(k, t) for k, (_, t) in enumerate(texts[:30])]
    copies = spark.createDataFrame(rows + [(k + 100, t) for k, t in rows], "doc_id int, text string")
    found = chunk_dedup.drop_repeated_chunks(copies, filter_bits=1 << 20).where("doc_id >= 100").collect()
    assert {r.chunks.clean_text for r in found} == {""}


def test_chunks_resist_insertions():
    text = " ".join(f"word{k * k % 977}" for k in range(800)).encode()
    assert len(set(chunk_dedup.chunks(text)) - set(chunk_dedup.chunks(text[:3000] + b"new" + text[3000:]))) <= 3


def test_template_automaton():
    rng = random.Random(5)
    for _ in range(200):
        templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 7))] for _ in range(3)]
        phrases = {tuple(templates[0][:2]): "x", tuple(templates[1][-3:]): "y"}
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        matches, places = licenses.TemplateAutomaton(templates, phrases).scan(words)
        assert sorted(places) == sorted(
            (k, label) for p, label in phrases.items() for k in range(31 - len(p)) if tuple(words[k : k + len(p)]) == p
        )
        parts = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i, len(t) + 1)}
        longest = [max(k for k in range(e + 1) if tuple(words[e - k : e]) in parts) for e in range(31)] + [0]
        assert [(e, n) for e, n, _ in matches] == [
            (e, longest[e]) for e in range(1, 31) if longest[e] >= 3 and longest[e + 1] != longest[e] + 1
        ]


def test_licenses(spark):
    rows = [
        (1, "Released under the MIT License."), (2, None), (3, "licensed under CC-BY-NC 4.0"), (4, "a mit of license"),
        (5, "This program is free software; you may redistribute it and/or modify it under the terms of the GNU General"
            " Public License as published by the Free Software Foundation"),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    labels = {r.doc_id: ({p.label for p in r.license.places}, {s.label for s in r.license.spans}) for r in found}
    assert labels == {1: ({"mit"}, {"mit"}), 2: (set(), set()), 3: (set(), {"cc-by-nc"}), 4: (set(), set()), 5: ({"gpl"}, {"gpl"})}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
        ("This work is hereby licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
        ("This work is licensed under a Creative Commons Attribution-Noncommercial-Share Alike 3.0 United States License", {"cc-by-nc-sa"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License", {"cc-by"}),
        ("Photos are licensed under CC BY 3.0", {"cc-by"}),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
         " the Software.", {"mit"}),
        ("Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products"
         " derived from this software without specific prior written permission.", {"bsd"}),
        ("You must cause any modified files to carry prominent notices stating that You changed the files; and You must"
         " retain, in the Source form of any Derivative Works that You distribute, all copyright notices", {"apache"}),
    ],
)
def test_license_variants_and_quoted_clauses(spark, text, labels):
    """The works and owners are made up."""
    found = licenses.find_licenses(spark.createDataFrame([(1, f"Some words before. {text} And after.")], "doc_id int, text string"))
    assert {s.label for s in found.first().license.spans} == labels


def test_samples_are_bounded_by_bytes(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"text {k} " * 20) for k in range(40)], "doc_id int, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    whole, _ = fitting.labelled_sample(docs, labels, "toxic")
    monkeypatch.setattr(fitting, "SAMPLE_BYTES", 1000)
    few, _ = fitting.labelled_sample(docs, labels, "toxic")
    assert few == whole[: len(few)] and 0 < len(few) < len(whole)
    assert sum(len(t) for t, _ in few) <= 1000


def test_slope_of_the_line_labels():
    """Against small steps of the log-likelihood, summed over all labellings."""
    rng = np.random.default_rng(3)
    documents = [rng.normal(size=(n, 3)) for n in (1, 4, 2, 6)]
    labels = [rng.integers(0, 2, len(d)) for d in documents]

    def log_likelihood(both):
        weights, change = both[:3], both[3:].reshape(2, 2)
        total = 0
        for features, given in zip(documents, labels):
            worth = lambda marks: (features @ weights) @ marks + sum(change[a][b] for a, b in zip(marks, marks[1:]))
            every = [[k >> j & 1 for j in range(len(given))] for k in range(1 << len(given))]
            total += worth(given) - np.log(sum(np.exp(worth(np.array(marks))) for marks in every))
        return total

    at, step = rng.normal(size=7), 1e-5
    want = [(log_likelihood(at + d) - log_likelihood(at - d)) / (2 * step) for d in np.eye(7) * step]
    a, b = log_slope(documents, labels, at[:3], at[3:].reshape(2, 2))
    assert np.r_[a, b.ravel()] == pytest.approx(want, abs=1e-6)


def test_late_lines_of_long_documents_are_learned():
    """What sets bad documents apart here stands after hundreds of ordinary lines."""
    ordinary, junk = np.array([[0.0, 1.0]] * 700), np.array([[0.0, 1.0]] * 300 + [[1.0, 1.0]] * 400)
    weights, _ = fit_field([ordinary, junk] * 100, [1, 0] * 100)
    assert weights[0] < -1


def test_line_marginals_sum_over_all_labellings():
    scores, change = [0.5, -1.0, 2.0, 0.1], [[0.3, -0.2], [0.1, 0.7]]
    total, good = 0.0, np.zeros(4)
    for k in range(16):
        labels = [k >> b & 1 for b in range(4)]
        p = np.exp(np.dot(labels, scores) + sum(change[a][b] for a, b in zip(labels, labels[1:])))
        total, good = total + p, good + p * np.array(labels)
    assert np.allclose(good_marginals(scores, change), good / total)


@pytest.mark.parametrize(
    "score, label, column", [(score_toxicity, "toxic", "toxicity"), (score_quality, "quality", "quality")]
)
def test_classifiers(spark, score, label, column):
    """Made-up texts: toxic ones hold made-up insults, bad ones end in symbol noise."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        marked = i % 3 == 0
        text = [rng.choice(words) for _ in range(60)]
        if marked and label == "toxic":
            text[rng.randrange(60)] = text[rng.randrange(60)] = rng.choice(["zwurkelt", "quoxxish"])
        if marked and label == "quality":
            text = [w + "***" for w in text]
        rows.append((i, " ".join(text)))
        labels.append((i, int(marked == (label == "toxic"))))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, f"doc_id long, {label} int")
    found = {r.doc_id: r[column] for r in score(docs, known).collect()}
    unseen = [(found[i], y) for i, y in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    pairs = [(a > b) + (a == b) / 2 for a, y in unseen for b, z in unseen if y > z]
    assert sum(pairs) / len(pairs) > 0.95
    assert found[900] == found[901] and 0 <= found[900] <= 1
    assert {r[column] for r in score(docs, known.limit(0)).collect()} == {0.0}


def test_empty_table(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (
        quality_rules.judge_quality(none), line_dedup.drop_repeated_lines(none), near_duplicates.near_duplicate_groups(none),
        decontamination.find_benchmark_passages(none, benchmark), packing.pack_documents(none), licenses.find_licenses(none),
        repeated_bytes.drop_repeated_strings(none), chunk_dedup.drop_repeated_chunks(none),
    ):
        assert result.count() == 0
