"""The reports over stored corpora, and the pipeline, on small made-up tables."""

import hashlib
import random
import tempfile
import zlib

import pytest

import corpus_pipeline
from roadpulse.llm import (
    chunk_dedup,
    decontamination,
    licenses,
    line_dedup,
    line_quality,
    near_duplicates,
    packing,
    phrases,
    quality_rules,
    repeated_bytes,
    toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
REPORTS = {
    decontamination.contamination_report:
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    licenses.license_report:
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    quality_rules.quality_report:
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, kept boolean",
    repeated_bytes.repeated_strings_report: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    toxicity.toxicity_report: "doc_id bigint, held_out boolean, score double, predicted int",
    chunk_dedup.repeated_chunks_report: "doc_id bigint, n_chunks bigint, n_removed bigint, removed_bytes bigint, kept_sha256 string",
    packing.packing_report:
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    line_quality.line_quality_report: "doc_id bigint, held_out boolean, score double, predicted int",
    near_duplicates.near_duplicates_report: "doc_id bigint, fingerprint string, component_id bigint",
    line_dedup.repeated_lines_report: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    phrases.collocations_report:
        "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
}
rng = random.Random(12)
PROSE = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(90)) for _ in range(9)]
#: Documents by id. Those from 10 on are copies, or hold a passage, a line or a licence.
TEXTS = {
    **dict(enumerate(PROSE[:6], start=1)),
    10: PROSE[0],
    11: PROSE[6] + "\n" + PROSE[1][:450] + "\n" + PROSE[7],
    12: PROSE[8] + "\nReleased under the MIT License, or the Apache License.\nand a line that comes again",
    13: PROSE[7][::-1] + "\n  And a line that comes AGAIN\t",
    14: PROSE[6][::-1] + " " + " ".join(PROSE[5].upper().split()[20:33]) + " " + PROSE[8][::-1],
    20: "buy now " * 40,
    21: "",
    22: None,
}
BENCHMARK = [(7, " ".join(PROSE[5].split()[20:32])), (30, "not in any text"), (31, None)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def stored(spark, texts):
    folder = tempfile.mkdtemp(prefix="roadpulse-test-")
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, (i + 1) % 2) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return stored(spark, TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return stored(spark, {})


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_columns_and_empty_tables(spark, empty, report):
    found = report(spark, empty)
    types = dict(found.dtypes)
    assert {c: types.get(c) for c in [x.split()[0] for x in REPORTS[report].split(",")]} == dict(x.split() for x in REPORTS[report].split(","))
    assert found.collect() == []


def by_id(found):
    rows = {r["doc_id"]: r.asDict() for r in found.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def test_contamination(spark, folder):
    for i, r in by_id(decontamination.contamination_report(spark, folder)).items():
        n = 12 if i in (6, 14) else 0
        assert (r["n_hit"], r["n_items"], r["contaminated"]) == (n, bool(n), bool(n)) and r["items_sha256"] == sha("7" if n else "")
        assert r["n_words"] == len((TEXTS[i] or "").replace(",", " ").replace(".", " ").split())


def test_licenses(spark, folder):
    rows = by_id(licenses.license_report(spark, folder))
    names = ["n_base", "first_word", "last_word", "base_labels"]
    assert [rows[12][c] for c in names] == [2, 93, 97, "apache,mit"] and 0 < rows[12]["score"] <= 1
    assert all([r[c] for c in names] == [0, None, None, ""] and r["labels"] == "" for i, r in rows.items() if i != 12)


def test_quality(spark, folder):
    rows = by_id(quality_rules.quality_report(spark, folder))
    assert {i for i, r in rows.items() if not r["kept"]} == {i for i, r in rows.items() if r["base_failed"]} == {20, 21, 22}
    assert (rows[20]["n_words"], rows[20]["word_chars"], rows[20]["n_repeat_words"]) == (80, 240, 80)


def test_repeated_strings(spark, folder):
    rows = by_id(repeated_bytes.repeated_strings_report(spark, folder))
    gone = {1: len(PROSE[0]), 10: len(PROSE[0]), 2: 450, 11: 450}
    assert {i: r["n_removed"] for i, r in rows.items() if r["n_removed"]} == gone
    assert rows[2]["kept_sha256"] == sha(PROSE[1][450:]) and rows[2]["n_spans"] == 1 and rows[22]["n_bytes"] == 0


def test_repeated_lines(spark, folder):
    rows = by_id(line_dedup.repeated_lines_report(spark, folder))
    assert {i: r["n_dropped"] for i, r in rows.items() if r["n_dropped"]} == {10: 1, 13: 1}
    assert rows[13]["kept_sha256"] == sha(PROSE[7][::-1]) and rows[10]["kept_sha256"] == sha("") and rows[22]["n_lines"] == 1


def test_repeated_chunks(spark, folder):
    rows = by_id(chunk_dedup.repeated_chunks_report(spark, folder))
    assert rows[10]["removed_bytes"] == len(PROSE[0]) and rows[10]["kept_sha256"] == sha("") and rows[1]["removed_bytes"] == 0
    assert 300 < rows[11]["removed_bytes"] <= 450


def test_near_duplicates(spark, folder):
    rows = by_id(near_duplicates.near_duplicates_report(spark, folder))
    assert {i: r["component_id"] for i, r in rows.items() if r["component_id"] != i} == {10: 1, 22: 21}
    assert rows[21]["fingerprint"] == "0" * 16 and all(len(r["fingerprint"]) == 16 for r in rows.values())


def test_packing(spark, folder):
    pieces = packing.packing_report(spark, folder).collect()
    for i in TEXTS:
        mine = [r for r in pieces if r["doc_id"] == i]
        assert sum(r["length"] for r in mine) == mine[0]["doc_tokens"]
    end = next(r for r in pieces if r["doc_id"] == 22)
    assert (end["start"], end["length"], end["ids_crc32"]) == (0, 1, zlib.crc32((1).to_bytes(4, "little")))


@pytest.mark.parametrize("report, cut", [(toxicity.toxicity_report, 0.5), (line_quality.line_quality_report, 0.3)])
def test_scores(spark, folder, report, cut):
    for i, r in by_id(report(spark, folder)).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= cut)


def test_pipeline_stages(spark, folder, empty):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = set(TEXTS)
    for (name, stage), gone in zip(corpus_pipeline.STAGES, [{20, 21, 22}, {10}, set(), {6, 14}]):
        docs = stage(spark, docs, folder).checkpoint()
        left -= gone
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        rows = {r.doc_id: r for r in docs.collect()}
        assert set(rows) == left and all(r.n_chars == len(r.text) for r in rows.values()), name
    assert rows[13].text == PROSE[7][::-1] and rows[1].text == PROSE[0]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_near_copies_leave_one_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id in (1, 2, 10)")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, folder).collect()} == {1, 2}
