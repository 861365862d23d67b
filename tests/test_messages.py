import json
import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.functions import messages as msg
from roadpulse.operators import messages
from roadpulse.plans import message_jobs as jobs
from roadpulse.schemas import MESSAGE, POSITION
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

CASES = [
    (jobs.decode_positions, messages.DECODE_POSITIONS_SQL),
    (jobs.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    (jobs.message_quality_report, messages.MESSAGE_QUALITY_REPORT_SQL),
    (jobs.dedup_resent_messages, messages.DEDUP_RESENT_MESSAGES_SQL),
    (jobs.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


def _messages(spark, values):
    rows = [(None, v, "test", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


# Made-up message bodies covering each status and field-typing rule.
GOLDEN = [
    (b'{"name":"0","dn":5,"t":5,"link":"A","v":50}', "ok", ("0", 5, None, None, 5.0, "A", None, None, 50.0)),
    (b'{"name":12,"dn":5.0,"t":1e1,"link":"A","v":NaN}', "type", ("12", None, None, None, 10.0, "A", None, None, "nan")),
    (b'{"t":"7.5","link":"A"}', "type", (None, None, None, None, None, "A", None, None, None)),
    (b'{"T":5,"LINK":"A"}', "missing", (None,) * 9),
    (b'{"t":5,"link":null}', "missing", (None, None, None, None, 5.0, None, None, None, None)),
    (b'[{"t":5,"link":"A"}]', "malformed", (None,) * 9),
    (b'{"t":5,"link":"A"', "malformed", (None,) * 9),
    (b"upstream timeout", "malformed", (None,) * 9),
    (b'{"t":5,"link":"\xff"}', "malformed", (None,) * 9),
    (b"", "empty", (None,) * 9),
    (None, "empty", (None,) * 9),
    (b'{"t":5,"link":" a b ","v":Infinity,"lane":2,"dn":5e0}', "type", (None, None, None, None, 5.0, " a b ", None, None, math.inf)),
]


def _norm(x):
    return "nan" if isinstance(x, float) and math.isnan(x) else x


def test_golden_messages(spark):
    df = _messages(spark, [g[0] for g in GOLDEN])
    status = {r.offset: r.status for r in messages.quarantine_bad_messages(df).collect()}
    decoded = {r.offset: tuple(_norm(x) for x in r[2:]) for r in messages.decode_positions(df).collect()}
    for i, (_, want_status, want_row) in enumerate(GOLDEN):
        assert status[i] == want_status, (GOLDEN[i][0], status[i])
        assert decoded[i] == want_row, (GOLDEN[i][0], decoded[i])


def test_quality_report_sums_to_messages(spark):
    d = sf_dir("odd")
    total = sum(r.messages for r in jobs.message_quality_report(spark, d).collect())
    assert total == jobs.topic_snapshot(spark, d).count()


def _bits(x):
    """Exact bits of a double; every NaN is one value, since JSON has a single NaN token."""
    if isinstance(x, float):
        return "nan" if math.isnan(x) else struct.pack(">d", x)
    return x


def _roundtrip(spark, rows):
    df = spark.createDataFrame(rows, POSITION)
    enc = messages.encode_positions(df)
    values = [bytes(r.value) for r in enc.collect()]
    for v in values:
        json.loads(v.decode("utf-8"))  # every value is one JSON object
    msgs = _messages(spark, values)
    back = [tuple(r[2:]) for r in messages.decode_positions(msgs).collect()]
    return sorted(map(lambda r: tuple(map(_bits, r)), back), key=repr), sorted(map(lambda r: tuple(map(_bits, r)), rows), key=repr)


def test_encode_decode_roundtrip_on_table(spark):
    rows = [tuple(r) for r in jobs.positions(spark, sf_dir("odd")).collect()]
    got, want = _roundtrip(spark, rows)
    assert got == want


doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
texts = st.one_of(st.none(), st.text(max_size=12))
position_rows = st.tuples(texts, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), texts, texts, doubles, texts, doubles, doubles, doubles)


@settings(max_examples=5, deadline=None)
@given(st.lists(position_rows, min_size=1, max_size=40))
def test_encode_decode_roundtrip_property(spark, rows):
    got, want = _roundtrip(spark, rows)
    assert got == want


def test_latest_positions_order(spark):
    d = sf_dir("odd")
    rows = jobs.latest_positions(spark, d, 50).collect()
    assert len(rows) == 50
    ts = [r.t for r in rows]
    assert all(a is not None for a in ts) and ts == sorted(ts, reverse=True)
    assert jobs.latest_positions(spark, d, 0).count() == 0
    with pytest.raises(ValueError):
        jobs.latest_positions(spark, d, -1)


def test_sample_positions_is_sub_multiset(spark):
    d = sf_dir("sf0.001")
    got = jobs.sample_positions(spark, d, 50)
    assert got.count() == 50
    assert got.exceptAll(jobs.raw_store(spark, d)).count() == 0


# Made-up message texts: white space, joined objects, trailing text, quotes and number spellings.
@pytest.mark.parametrize(
    "text, name",
    [
        ('{"name": "7", "t": 5.0}\n', "7"),
        ('\t {"name": "7"} ', "7"),
        ('{"name": 1.50}', "1.50"),
        ('{"name": 1e2}', "1e2"),
        ('{"name": NaN}', "NaN"),
        ('{"name": -12}', "-12"),
        ('{"a": {"b": 1}, "m": 5, "name": "7"}', "7"),
        ('{"name": "7"}{"name": "8"}', None),
        ('{"name": "7"} junk}', None),
        ('{"name": "7"},"z":1}', None),
        ('{"name": "7"},"m":{"name": "8"}', None),
        ("{'name': '7'}", None),
        ('[{"name": "7"}]', None),
        ('{"name": "7"', None),
        ('5', None),
    ],
)
def test_decodes_exactly_one_object(spark, text, name):
    df = spark.createDataFrame([(0, 0, bytearray(text.encode()))], "partition int, offset long, value binary")
    assert messages.decode_positions(df).first()["name"] == name
    status = messages.quarantine_bad_messages(df).first()["status"]
    assert (status == "malformed") == (name is None)


def test_text_after_an_object_does_not_count_as_late(spark):
    rows = [(0, 0, '{"t":500,"link":"A"} xyz'), (0, 1, '{"t":10,"link":"A"}')]
    df = spark.createDataFrame([(p, o, bytearray(v.encode())) for p, o, v in rows], "partition int, offset long, value binary")
    assert messages.late_message_report(df).count() == 0


@pytest.mark.parametrize("n", [1, 3, 5, 9, 50])
def test_latest_messages_are_found_without_decoding_all(spark, n):
    # made-up messages: the time escaped, repeated, quoted, nested, in capitals, missing or no number
    texts = ['{"t":5}', '{"t": 7.5,"name":"a"}', '{"\\u0074":90}', '{"t":1,"t":80}', '{"t":"99"}', '{"a":{"t":98}}', '{"T":97}', "{}",
             '{"t":NaN}', '{"t":6e1}', '{"t":60,"note":"\\"t\\":3"}', '{"t":61', '{"t":60,"name":"b"}', None, '{"t":-3}']
    rows = [(None, None if x is None else x.encode(), "t", 0, k, None, 0) for k, x in enumerate(texts)]
    topic = spark.createDataFrame(rows, MESSAGE)

    def latest(df):
        return [(str(r.t), r.offset) for r in messages.decode_positions(df).orderBy(F.desc_nulls_last("t"), "offset").limit(n).collect()]

    assert latest(messages.maybe_latest(topic, n)) == latest(topic)


def test_a_filter_does_not_parse_messages_again(spark):
    topic = spark.createDataFrame([], MESSAGE)

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    decoded = messages.decode_positions(topic, fields=["name", "t", "link", "v"])
    assert parsers(decoded.where("name IS NOT NULL AND link IS NOT NULL AND abs(t) < 9 AND v > 0")) == parsers(decoded)


def test_plain_messages_are_read_at_once_with_the_same_fields(spark):
    # made up for the test
    plain = '{"name":"é","dn":5,"orig":"x","dest":"","t":1e3,"link":" L","x":0.1,"s":-1.0,"v":12345.678}'
    odd = [
        plain.replace("0.1", "-0.0"), plain.replace("5,", "5.0,"), plain.replace('"x"', "3"), plain.replace("0.1", "NaN"),
        plain.replace("1e3", "01"), plain + "}", f"[{plain}]", plain.replace('"s"', '"x"'), plain.replace('"x":0.1,', ""), "{}", "",
    ]
    values = [plain, plain.replace(":", " : "), plain.replace("5,", "null,"), *odd]
    rows = spark.createDataFrame([(k, v.encode()) for k, v in enumerate(values)], "k int, value binary")
    fields = POSITION.fieldNames()
    general = rows.select("k", "value", msg.parse().alias("_p")).select("k", *msg.decoded_columns())
    at_once = rows.select("k", msg.decoded().alias("d")).select("k", *[f"d.{f}" for f in fields])
    assert rows_of_spark(at_once.orderBy("k")) == rows_of_spark(general.orderBy("k"))
    read = rows.where(msg._plain_fields("value", fields).isNotNull())
    assert [r.k for r in read.orderBy("k").collect()] == [0, 1, 2, 3 + odd.index(plain.replace('"s"', '"x"'))]
    # of a key that stands twice, repair takes the first value
    twice = rows.where(F.col("k") == 3 + odd.index(plain.replace('"s"', '"x"'))).select(msg.lenient_fields().alias("d")).first().d
    assert (twice.x, twice.s) == (0.1, None)


def test_plain_messages_are_parsed_in_batches(spark):
    # made up for the test: every tenth message has a key twice, every seventh is cut short
    def value(k):
        text = f'{{"name":"{k}","dn":5,"orig":null,"dest":"é","t":{k}.5,"link":"L","x":null,"s":-1.0,"v":1e1}}'
        return (text.replace('"s"', '"t"') if k % 10 == 0 else text[:-1] if k % 7 == 0 else text).encode()

    rows = spark.createDataFrame([(k, value(k)) for k in range(1, 60)], "offset bigint, value binary").coalesce(1)
    found = rows.select("offset", msg.decoded("value", ["t", "orig", "name"]).alias("d")).select("offset", "d.*")
    assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()
    for r in found.collect():
        cut = r.offset % 10 and r.offset % 7 == 0
        t = None if cut else -1.0 if r.offset % 10 == 0 else r.offset + 0.5
        assert tuple(r)[1:] == (t, None, None if cut else str(r.offset))
