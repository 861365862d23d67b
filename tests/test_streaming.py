import json
import os
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import linkstats, messages
from roadpulse.plans import message_jobs, stream_jobs as jobs
from roadpulse.plans.trajectory_jobs import moving_per_tick
from roadpulse.schemas import MESSAGE, POSITION
from roadpulse.sources import stores
from roadpulse.streaming import pipeline, replay, views
from roadpulse.streaming.release import Steps
from roadpulse.streaming.runner import await_all
from roadpulse.streaming.topic import publish, read_topic_stream
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

CASES = [
    (jobs.stream_raw_sink, jobs.STREAM_RAW_SINK_SQL, None),
    (jobs.stream_link_stats, jobs.STREAM_LINK_STATS_SQL, None),
    (jobs.stream_positions_to_stores, jobs.STREAM_LINK_STATS_SQL, None),
    (jobs.stream_resume_after_stop, jobs.STREAM_LINK_STATS_SQL, None),
    (jobs.stream_fanout_top_links, jobs.STREAM_FANOUT_TOP_LINKS_SQL, [(1, True, True), (0, False, False)]),
    (jobs.stream_replay, jobs.STREAM_REPLAY_SQL, None),
    (jobs.replay_resume_after_stop, jobs.REPLAY_RESUME_AFTER_STOP_SQL, None),
    (jobs.topic_roundtrip, jobs.TOPIC_ROUNDTRIP_SQL, None),
    (jobs.stream_vehicle_state_upsert, jobs.STREAM_VEHICLE_STATE_UPSERT_SQL, None),
    (jobs.speed_drop_alerts_stream, jobs.SPEED_DROP_ALERTS_STREAM_SQL, None),
    (jobs.stream_windowed_speed_watermark, jobs.STREAM_WINDOWED_SPEED_SQL, None),
    (jobs.stream_top_congested_live, jobs.STREAM_TOP_CONGESTED_SQL, [(1, True, True), (0, False, False)]),
    (jobs.stream_vehicle_silences, jobs.STREAM_VEHICLE_SILENCES_SQL, None),
    (jobs.archive_finished_run, jobs.ARCHIVE_FINISHED_RUN_SQL, None),
    (jobs.stream_speed_against_usual, jobs.STREAM_SPEED_AGAINST_USUAL_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, order):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), d, sql, order=order)


def _split_topic(spark, folder, topic_dir, parts):
    """Write the stored messages as ``parts`` files of consecutive offsets, one per micro-batch."""
    msgs = message_jobs.topic_snapshot(spark, folder)
    bounds = msgs.agg(F.max("offset")).first()[0] + 1
    step = -(-bounds // parts)
    for i in range(parts):
        chunk = msgs.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(topic_dir)
        # The file source orders files by modification time; make it follow the chunk order.
        for f in os.listdir(topic_dir):
            p = os.path.join(topic_dir, f)
            if f.endswith(".parquet") and not hasattr(_split_topic, "_seen_" + f):
                setattr(_split_topic, "_seen_" + f, True)
                os.utime(p, (1_000_000 + i, 1_000_000 + i))


def test_result_does_not_depend_on_batches(spark, scratch):
    d = sf_dir("odd")
    topic = os.path.join(scratch, "topic")
    _split_topic(spark, d, topic, 4)
    st = pipeline.run_to_stores(spark, topic, os.path.join(scratch, "run"), max_files_per_trigger=1)
    log = stores.read_log(spark, st.log)
    assert log.select("batch_id").distinct().count() == 4
    assert log.groupBy("batch_id", "time", "link").count().where("count > 1").count() == 0
    assert_same_rows(pipeline.current_link_stats(spark, st), d, jobs.STREAM_LINK_STATS_SQL)
    assert pipeline.raw_rows(spark, st).count() == message_jobs.topic_snapshot(spark, d).count()


def test_topic_is_parsed_once_for_both_stores(spark, scratch):
    d, topic, root = sf_dir("odd"), os.path.join(scratch, "topic"), os.path.join(scratch, "run")
    msgs = message_jobs.topic_snapshot(spark, d)
    for late in (False, True):
        msgs.where((F.col("offset") % 2 == 1) == late).write.mode("append").parquet(topic)
        st = pipeline.run_to_stores(spark, topic, root, decode_once=True)
    # Forget that the last batch of each query committed, as after a crash between write and commit.
    before = sorted(rows_of_spark(stores.read_log(spark, st.log)), key=repr)
    for query in ("raw", "stats"):
        commits = os.path.join(st.checkpoint(query), "commits")
        last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
        for f in (last, f".{last}.crc"):
            os.remove(os.path.join(commits, f))
    pipeline.run_to_stores(spark, topic, root, decode_once=True)
    assert sorted(rows_of_spark(stores.read_log(spark, st.log)), key=repr) == before
    assert_same_rows(pipeline.raw_rows(spark, st), d, jobs.STREAM_RAW_SINK_SQL)
    assert_same_rows(pipeline.current_link_stats(spark, st), d, jobs.STREAM_LINK_STATS_SQL)
    with open(os.path.join(st.checkpoint("stats"), "sources", "0", "0")) as f:
        assert st.raw in f.read()  # the statistics query reads the raw store, not the topic


CONSOLE_RUN = """
import sys
from pyspark.sql import SparkSession
from roadpulse.streaming import pipeline
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
for decode_once in (False, True):
    pipeline.run_to_stores(spark, sys.argv[1], f"{sys.argv[2]}/{decode_once}", console=True, decode_once=decode_once)
"""


def test_console_prints_changed_groups(spark, scratch):
    rows = [("0", 5, "E1", "W1", 5.0, "E1I4", 250.0, -1.0, 50.0), ("1", 5, "E1", "W1", 5.0, "E1I4", 100.0, 150.0, 20.0)]
    topic = os.path.join(scratch, "topic")
    publish(messages.encode_positions(spark.createDataFrame(rows, POSITION)), topic, "t")
    # The console is that of Spark's own process, so the run needs one whose output can be read.
    run = subprocess.run(
        [sys.executable, "-c", CONSOLE_RUN, topic, os.path.join(scratch, "run")],
        stdout=subprocess.PIPE, text=True, timeout=300, check=True,
    )
    shown = [[cell.strip() for cell in line.strip("|").split("|")] for line in run.stdout.splitlines() if "E1I4" in line]
    assert shown == [["5.0", "E1I4", "2", "35.0"]] * 2


def test_state_on_disk_survives_a_restart(spark, scratch):
    d, topic, root = sf_dir("odd"), os.path.join(scratch, "topic"), os.path.join(scratch, "run")
    msgs = message_jobs.topic_snapshot(spark, d)
    for late in (False, True):  # most groups of the second run go on from the state of the first
        msgs.where((F.col("offset") % 2 == 1) == late).write.mode("append").parquet(topic)
        st = pipeline.run_to_stores(spark, topic, root, state_store="rocksdb")
    assert_same_rows(pipeline.current_link_stats(spark, st), d, jobs.STREAM_LINK_STATS_SQL)
    state = [name for _, _, names in os.walk(os.path.join(st.checkpoint("stats"), "state")) for name in names]
    assert any(name.endswith(".changelog") for name in state)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_replayed_batch_replaces_its_log_rows(spark, scratch):
    d = sf_dir("sf0.001")
    topic = os.path.join(scratch, "topic")
    _split_topic(spark, d, topic, 3)
    root = os.path.join(scratch, "run")
    st = pipeline.run_to_stores(spark, topic, root, max_files_per_trigger=1)
    before = sorted(rows_of_spark(stores.read_log(spark, st.log)), key=repr)
    # Forget that the last batch committed, as after a crash between write and commit.
    commits = os.path.join(st.checkpoint("stats"), "commits")
    for f in ("2", ".2.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))
    pipeline.run_to_stores(spark, topic, root, max_files_per_trigger=1)
    after = sorted(rows_of_spark(stores.read_log(spark, st.log)), key=repr)
    assert after == before


def test_golden_change_log(spark, scratch):
    # Made-up positions in three micro-batches; the late row of batch 1 revises (5, E1I4).
    batches = [
        [("0", 5, "E1", "W1", 5.0, "E1I4", 250.0, -1.0, 50.0), ("1", 5, "E1", "W1", 5.0, "E1I4", 100.0, 150.0, 20.0),
         ("2", 5, "N1", "S1", 5.0, "N1I1", 150.0, -1.0, 30.0)],
        [("3", 5, "E1", "W1", 5.0, "E1I4", 25.0, 75.0, 5.0), ("0", 5, "E1", "W1", 10.0, "I4I3", 0.0, -1.0, 50.0)],
        [("5", 5, "S2", "N2", 35.0, "S2I2", 150.0, -1.0, 30.0)],
    ]
    topic = os.path.join(scratch, "topic")
    for i, rows in enumerate(batches):
        publish(messages.encode_positions(spark.createDataFrame(rows, POSITION)).coalesce(1), topic, "t")
        for f in os.listdir(topic):
            p = os.path.join(topic, f)
            if f.endswith(".parquet") and os.path.getmtime(p) > 2_000_000:
                os.utime(p, (1_000_000 + i, 1_000_000 + i))
    st = pipeline.run_to_stores(spark, topic, os.path.join(scratch, "run"), max_files_per_trigger=1)
    log = sorted((r.batch_id, r.time, r.link, r.vcount, r.vspeed) for r in stores.read_log(spark, st.log).collect())
    assert log == [
        (0, 5.0, "E1I4", 2, 35.0), (0, 5.0, "N1I1", 1, 30.0),
        (1, 5.0, "E1I4", 3, 25.0), (1, 10.0, "I4I3", 1, 50.0),
        (2, 35.0, "S2I2", 1, 30.0),
    ]
    raw_total = {r.link: r.total_records for r in linkstats.avg_speed_per_link(stores.read_log(spark, st.log)).collect()}
    assert raw_total["E1I4"] == 5  # the uncompacted log double counts the revised group
    current = {r.link: r.total_records for r in linkstats.avg_speed_per_link(pipeline.current_link_stats(spark, st)).collect()}
    assert current["E1I4"] == 3


def test_replay_laws(spark, scratch):
    d = sf_dir("sf0.001")
    out = os.path.join(scratch, "out")
    sent = []
    replay.replay(spark, jobs.positions(spark, d), out, ticks_per_batch=400, interval=0.0, report=sent.extend)
    rows = replay.read_replay(spark, out)
    assert sent == [(r.t, r.sent_count) for r in moving_per_tick(spark, d).orderBy("t").collect()]
    assert rows.where(F.col("batch_id") != F.floor((F.col("tick") - 1) / 400)).count() == 0
    assert_same_rows(rows.drop("batch_id"), d, "SELECT tick, name, dn, orig, dest, t, link, x, s, v FROM (" +
                     jobs.STREAM_REPLAY_SQL + ") r")


def test_replay_refuses_table_without_t(spark, scratch):
    df = spark.createDataFrame([("a", 1.0)], "name string, v double")
    with pytest.raises(ValueError):
        replay.replay(spark, df, os.path.join(scratch, "o"))


def test_published_messages_decode_to_moving_rows(spark):
    d = sf_dir("sf0.001")
    pub = jobs.replay_trajectories_to_topic(spark, d)
    for r in pub.limit(20).collect():
        assert set(json.loads(bytes(r.value))) == set(POSITION.fieldNames())
    msgs = pub.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                      F.col("tick").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = messages.decode_positions(msgs, keep_key=False)
    assert_same_rows(decoded, d, jobs.TOPIC_ROUNDTRIP_SQL)


def test_heavy_links_bounds(spark, scratch):
    d = sf_dir("odd")
    topic = os.path.join(scratch, "topic")
    _split_topic(spark, d, topic, 3)
    q = views.start_heavy_links(read_topic_stream(spark, topic, max_files_per_trigger=1), f"{scratch}/s", f"{scratch}/c", k=200)
    await_all([q])
    got = {r.link: r.estimated_records for r in views.heavy_links(spark, f"{scratch}/s", k=200).collect()}
    exact = {r.link: r["count"] for r in message_jobs.decode_positions(spark, d).where("link IS NOT NULL").groupBy("link").count().collect()}
    n = sum(exact.values())
    for link, c in exact.items():
        if c >= 0.01 * n:
            assert link in got
    for link, est in got.items():
        assert exact[link] >= 0.008 * n
        assert abs(est - exact[link]) <= n / 201


def test_vehicle_state_ignores_late_rows(spark, scratch):
    # Made-up messages: vehicle 9 moves to B at t=10, then a late t=5 message arrives.
    vals = [b'{"name":"9","t":5,"link":"A","x":1,"v":2}', b'{"name":"9","t":10,"link":"B","x":3,"v":4}',
            b'{"name":"9","t":5,"link":"C","x":5,"v":6}']
    topic = os.path.join(scratch, "topic")
    for i, v in enumerate(vals):
        spark.createDataFrame([(None, v, "t", 0, i, None, 0)], MESSAGE).coalesce(1).write.mode("append").parquet(topic)
        for f in os.listdir(topic):
            p = os.path.join(topic, f)
            if f.endswith(".parquet") and os.path.getmtime(p) > 2_000_000:
                os.utime(p, (1_000_000 + i, 1_000_000 + i))
    q = views.start_vehicle_state(read_topic_stream(spark, topic, max_files_per_trigger=1), f"{scratch}/state", f"{scratch}/ck")
    await_all([q])
    assert [(r.name, r.t, r.link) for r in views.read_vehicle_state(spark, f"{scratch}/state").collect()] == [("9", 10.0, "B")]


def test_alerts_are_raised_kept_and_cleared(spark, scratch):
    topic, table = os.path.join(scratch, "topic"), os.path.join(scratch, "alerts")
    links = spark.createDataFrame([("A", 20.0), ("B", 20.0)], "link string, free_flow_speed double")
    slow = [(str(k), 5.0, link, 1.0) for k in range(3) for link in ("A", "B")]
    batches = [slow, [("9", 10.0, "A", 2.0)], [("10", 5.0, "A", 90.0)], [("11", 5.0, "B", 90.0)]]
    want = [{"A", "B"}, {"A", "B"}, {"B"}, set()]
    for n, links_left in enumerate(want, start=1):
        folder = os.path.join(topic, f"b{n}")
        rows = [(name, 5, "E1", "W1", t, link, 1.0, -1.0, v) for name, t, link, v in batches[n - 1]]
        publish(messages.encode_positions(spark.createDataFrame(rows, POSITION)), folder, "t")
        await_all([views.start_speed_alerts(read_topic_stream(spark, f"{topic}/*"), links, table, f"{scratch}/c")])
        assert {r.link for r in views.read_alerts(spark, table).collect()} == links_left


def test_alert_of_a_null_time_is_kept_current(spark, scratch):
    topic, table = os.path.join(scratch, "topic"), os.path.join(scratch, "alerts")
    links = spark.createDataFrame([("A", 20.0)], "link string, free_flow_speed double")
    # made-up positions without a time: slow at first, then one so fast that the mean is fine, then slow ones again
    batches = [[1.0] * 3, [200.0], [0.5] * 60]
    want = [[(3, 1.0)], [], [(64, (3 + 200 + 30) / 64)]]
    for n, speeds in enumerate(batches):
        rows = [("v", 5, "E1", "W1", None, "A", 1.0, -1.0, v) for v in speeds]
        publish(messages.encode_positions(spark.createDataFrame(rows, POSITION)), topic, "t")
        await_all([views.start_speed_alerts(read_topic_stream(spark, topic), links, table, f"{scratch}/c")])
        assert [(r.vcount, r.vspeed) for r in views.read_alerts(spark, table).collect()] == want[n]


def _recording(spark):
    # made-up positions: nothing moves at t = 10
    rows = [(n, 5, "E1", "W1", t, "A", 1.0, -1.0, v) for n, t, v in
            [("a", 5.0, 1.0), ("b", 5.0, 2.0), ("a", 10.0, 0.0), ("a", 15.0, 3.0), ("a", 20.0, 3.0)]]
    return spark.createDataFrame(rows, POSITION)


def _counted(spark, df):
    """``df``, and a counter of the rows that are read from it."""
    read = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(note, df.schema), read


def _topic_rows(spark, topic):
    return sorted((r.offset, r.tick, json.loads(r.value)["name"]) for r in spark.read.parquet(topic).collect())


@pytest.mark.parametrize("several", [1, 3])
def test_replay_keeps_batches_and_order(spark, scratch, several):
    df = _recording(spark)
    replay.replay(spark, df, f"{scratch}/rows", interval=0.0, batches_per_file=several)
    got = sorted((r.batch_id, r.tick, r.name) for r in replay.read_replay(spark, f"{scratch}/rows").collect())
    assert got == [(0, 1, "a"), (0, 1, "b"), (2, 3, "a"), (3, 4, "a")]
    replay.replay(spark, df, f"{scratch}/topic", interval=0.0, encode=True, batches_per_file=several)
    assert _topic_rows(spark, f"{scratch}/topic") == [(0, 1, "a"), (1, 1, "b"), (2, 3, "a"), (3, 4, "a")]


def test_replay_releases_one_instant_per_interval(spark, scratch):
    topic, seen = f"{scratch}/topic", []

    def note(counts):
        seen.append((time.monotonic(), counts, len([f for f in os.listdir(topic) if f.endswith(".parquet")])))

    assert replay.replay(spark, _recording(spark), topic, interval=0.3, encode=True, report=note) == 4
    assert [(counts, files) for _, counts, files in seen] == [([(5.0, 2)], 1), ([(15.0, 1)], 2), ([(20.0, 1)], 3)]
    # the instant at which nothing moves takes its interval too
    assert seen[1][0] - seen[0][0] >= 0.55 and seen[2][0] - seen[1][0] >= 0.25


def test_stopped_replay_goes_on_and_a_second_one_follows(spark, scratch):
    df, topic = _recording(spark), f"{scratch}/topic"
    st = pipeline.StreamStores(f"{scratch}/stores")

    def store():
        await_all(pipeline.start_stores(read_topic_stream(spark, topic), st))
        return pipeline.raw_rows(spark, st).count()

    go = {"interval": 0.0, "encode": True}
    assert replay.replay(spark, df, topic, "one", stop_after=1, **go) == 1
    assert store() == 2
    assert replay.replay(spark, df, topic, "one", **go) == 2  # from the next instant that sends anything
    assert replay.replay(spark, df, topic, "one", **go) == 0
    assert store() == 4
    replay.replay(spark, df, topic, "two", **go)
    assert store() == 8
    assert [r[:2] for r in _topic_rows(spark, topic)] == list(enumerate([1, 1, 3, 4] * 2))


def test_publications_share_no_offset_and_repeat_without_effect(spark, scratch):
    values = spark.range(10).select(F.col("id").cast("string").cast("binary").alias("value"))
    for name in ("a", "b", "a", None):
        publish(values, scratch, "t", publication=name)
    rows = spark.read.parquet(scratch).collect()
    assert sorted(r.offset for r in rows) == list(range(30))
    with pytest.raises(ValueError):
        publish(values.limit(3), scratch, "t", publication="a")


def test_published_messages_keep_the_order_of_their_rows(spark, scratch):
    texts = ["c", "a", "d", "b", "a"]
    publish(spark.createDataFrame([(t.encode(),) for t in texts], "value binary").coalesce(1), scratch, "t")
    assert [bytes(r.value).decode() for r in spark.read.parquet(scratch).orderBy("offset").collect()] == texts


def test_replay_to_stores_parses_each_message_once(spark, scratch, monkeypatch):
    decode, calls = messages.decode_positions, []
    monkeypatch.setattr(messages, "decode_positions", lambda *a, **k: calls.append(k) or decode(*a, **k))
    st = replay.replay_to_stores(spark, _recording(spark), scratch, interval=0.0)
    assert len(calls) == 1
    assert pipeline.raw_rows(spark, st).count() == 4
    assert sum(r.vcount for r in pipeline.current_link_stats(spark, st).collect()) == 4


def test_interrupted_publication_is_completed(spark, scratch, monkeypatch):
    values = spark.range(0, 10, 1, 5).select(F.col("id").cast("string").cast("binary").alias("value"))
    release, done = Steps.release, []

    def fail_late(self, step):
        if len(done) == 2:
            raise OSError("made-up failure")
        done.append(step)
        release(self, step)

    monkeypatch.setattr(Steps, "release", fail_late)
    with pytest.raises(OSError):
        publish(values, scratch, "t", publication="a")
    monkeypatch.undo()
    publish(values, scratch, "t", publication="a")
    rows = spark.read.parquet(scratch).collect()
    assert sorted(r.offset for r in rows) == list(range(10)) and len({bytes(r.value) for r in rows}) == 10


def test_only_the_first_message_of_a_tick_is_parsed(spark):
    # made up for the test
    rows = [(1, tick, 10 * tick + k, f'{{"t": {5.0 * tick}}}'.encode()) for tick in (1, 3) for k in range(3)]
    sent = jobs.sent_per_tick(spark.createDataFrame(rows, "run_id int, tick bigint, offset bigint, value binary"))
    assert sorted(map(tuple, sent.collect())) == [(1, 1, 5.0, 3, 10, 12), (1, 3, 15.0, 3, 30, 32)]
    plan = sent._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan[:plan.index("Join")] and "from_json" not in plan[plan.index("Join"):]


def test_timetable_counts_moving_rows_of_every_instant(spark):
    # made-up positions: a repeated row, rows without a time, speeds that are null, NaN or negative
    nan = float("nan")
    seen = [(5.0, 1.0), (5.0, 1.0), (5.0, None), (None, 3.0), (7.0, nan), (7.0, -1.0), (-0.0, 2.0), (0.0, 2.0), (nan, 4.0)]
    rows = spark.createDataFrame([("a", 5, "E1", "W1", t, "A", 1.0, -1.0, v) for t, v in seen], POSITION)
    found = replay.timetable(rows).orderBy("tick").select("tick", F.col("t").cast("string"), "count").collect()
    assert list(map(tuple, found)) == [(1, "0.0", 2), (2, "5.0", 2), (3, "7.0", 0), (4, "NaN", 1)]
    assert replay.timetable(rows.limit(0)).collect() == []


def test_replays_of_a_recording_share_its_timetable(spark, monkeypatch):
    recording, read = _counted(spark, _recording(spark))
    monkeypatch.setattr(jobs, "positions", lambda *_: recording)
    found = jobs.replay_resume_after_stop(spark, "")
    want = [(run, tick, n) for run in (1, 2) for tick, n in ((1, 2), (3, 1), (4, 1))]
    assert sorted((r.run, r.tick, r.sent_count) for r in found.collect()) == want
    assert read.value == 3 * 5  # for the timetable, and for the messages of each run


def test_replay_to_stores_reads_the_recording_twice(spark, scratch):
    recording, read = _counted(spark, _recording(spark))
    st = replay.replay_to_stores(spark, recording, scratch, interval=0.0)
    assert pipeline.raw_rows(spark, st).count() == 4
    assert read.value == 2 * 5  # for the timetable, and for the messages
    with pytest.raises(ValueError):
        replay.replay_to_stores(spark, recording.drop("t"), f"{scratch}/without")


PUBLISH_RUN = """
import sys
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from roadpulse.streaming.topic import publish
# A sort that gets more than 100 rows spills them to disk.
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.shuffle.spill.numElementsForceSpillThreshold", "100")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", f"file://{sys.argv[1]}")
    .config("spark.eventLog.compress", "false").config("spark.eventLog.rolling.enabled", "false").getOrCreate()
)
values = spark.range(0, 3000, 1, 3).select(F.col("id").cast("string").cast("binary").alias("value"))
publish(values, sys.argv[2], "t")
spark.stop()
"""


def test_publishing_spills_nothing(spark, scratch):
    events, topic = os.path.join(scratch, "events"), os.path.join(scratch, "topic")
    os.makedirs(events)
    subprocess.run([sys.executable, "-c", PUBLISH_RUN, events, topic], timeout=300, check=True)
    with open(os.path.join(events, os.listdir(events)[0])) as log:
        tasks = [e["Task Metrics"] for e in map(json.loads, log) if e["Event"] == "SparkListenerTaskEnd"]
    assert tasks and sum(t["Disk Bytes Spilled"] + t["Memory Bytes Spilled"] for t in tasks) == 0
    rows = spark.read.parquet(topic).orderBy("offset").collect()
    assert [(r.offset, bytes(r.value)) for r in rows] == [(k, str(k).encode()) for k in range(3000)]
