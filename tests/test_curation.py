import os

from roadpulse.operators import curation, messages
from roadpulse.schemas import MESSAGE
from tests.conftest import rows_of_spark


def _links(spark):
    return spark.createDataFrame([("AB",), ("ab",), ("Cd",), (None,)], "link string")


def _messages(spark, values):
    return spark.createDataFrame([(None, v, "t", 0, k, None, 0) for k, v in enumerate(values)], MESSAGE)


def test_messages_are_repaired_or_set_aside(spark):
    # Made-up messages, damaged on purpose, with what is left of name, dn, t, link and v.
    cases = [
        (b'{"name":7,"T":"5","LINK":" cD ","v":"2.5","dn":5.0}', ("7", 5, 5.0, "Cd", 2.5, None)),
        (b' [{"name":"a","t":5,"link":"ab","v":1}]\n', ("a", None, 5.0, "ab", 1.0, None)),
        (b'{"name":"a","t":5,"link":"aB","v":1,"V":9}', ("a", None, 5.0, "AB", 1.0, None)),
        (b'{"name":1.50,"t":1e1,"link":"AB","v":3,"dn":5.5}', ("1.50", None, 10.0, "AB", 3.0, None)),
        (b'{"name":"a","t":" 5","link":"AB","v":1}', ("a", None, None, "AB", 1.0, "no time")),
        (b'{"name":"a","t":5,"link":"AB","v":NaN}', ("a", None, 5.0, "AB", None, "not moving")),
        (b'{"name":"a","t":5,"link":"zz","v":1}', ("a", None, 5.0, None, 1.0, "no link")),
        (b'{"name":true,"t":5,"link":"AB","v":1}', (None, None, 5.0, "AB", 1.0, "no name")),
    ]
    unreadable = [b'[{"name":"a"},{"name":"b"}]', b'{"name":"a"}{"t":1}', b'{"name":"a"},{"t":1}', b"[]", b"", b"5", b'{"na', b"\xff{}", None]
    found = curation.repair_positions(_messages(spark, [v for v, _ in cases] + unreadable), _links(spark)).orderBy("offset")
    got = [tuple(r) for r in found.select("name", "dn", "t", "link", "v", "reason").collect()]
    assert got == [want for _, want in cases] + [(None,) * 5 + ("unreadable",)] * len(unreadable)


def test_a_position_is_kept_once_and_reruns_add_nothing(spark, scratch):
    # Made-up messages: the second is the first again with another speed.
    values = [b'{"name":"a","t":5,"link":"AB","v":%d}' % v for v in (1, 2)] + [b'{"name":"b","t":5,"link":"AB","v":3}', b"oops"]
    repaired = curation.repair_positions(_messages(spark, values), _links(spark))
    clean, aside = os.path.join(scratch, "clean"), os.path.join(scratch, "aside")
    for _ in range(2):
        curation.write_curated(repaired, clean, aside)
    kept = spark.read.parquet(clean).select("offset", "name", "t", "v")
    assert sorted(rows_of_spark(kept)) == [(0, "a", 5.0, 1.0), (2, "b", 5.0, 3.0)]
    assert rows_of_spark(spark.read.parquet(aside).select("offset", "value", "reason")) == [(3, b"oops", "unreadable")]


def test_quarantine_holds_what_the_raw_store_lacks_also_after_a_rerun(spark, scratch):
    # Made-up messages: one is fine, one lacks its link, one is no JSON.
    topic = _messages(spark, [b'{"name":"a","t":5,"link":"AB","v":1}', b'{"name":"a","t":5}', b"oops"])
    raw, aside = os.path.join(scratch, "raw"), os.path.join(scratch, "aside")
    for _ in range(2):
        messages.write_quarantine(topic, raw, aside)
    assert rows_of_spark(spark.read.parquet(raw).select("name", "t", "link", "v")) == [("a", 5.0, "AB", 1.0)]
    bad = spark.read.parquet(aside).select("offset", "value", "status")
    assert sorted(rows_of_spark(bad)) == [(1, b'{"name":"a","t":5}', "missing"), (2, b"oops", "malformed")]
