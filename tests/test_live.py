import os

import pytest

from roadpulse.errors import NotFoundError
from roadpulse.operators import linkstats, messages
from roadpulse.plans import stream_jobs as jobs
from roadpulse.schemas import POSITION, STATS_LOG
from roadpulse.streaming import live, views
from roadpulse.streaming.runner import await_all
from roadpulse.streaming.topic import publish, read_topic_stream
from tests.conftest import assert_same_rows, sf_dir


def _send(spark, topic, batch, rows):
    """Publish made-up (name, t, link, v) positions as one batch."""
    full = [(name, 5, "E1", "W1", t, link, 1.0, -1.0, v) for name, t, link, v in rows]
    publish(messages.encode_positions(spark.createDataFrame(full, POSITION)).coalesce(1), f"{topic}/b{batch}", "t")


def test_ranking_follows_every_batch(spark, scratch):
    log, root = os.path.join(scratch, "log"), os.path.join(scratch, "run")
    with pytest.raises(NotFoundError):
        live.read_top_congested(spark, root)
    # made-up revisions (run, batch, time, link, vcount): B overtakes A, a stale copy changes nothing, C pushes A out
    batches = [
        ([(1, 0, 5.0, "A", 4), (1, 0, 5.0, "B", 2)], [("A", 4.0), ("B", 2.0)]),
        ([(1, 1, 5.0, "B", 9), (2, 0, 5.0, "A", 2)], [("B", 9.0), ("A", 3.0)]),
        ([(1, 0, 5.0, "B", 2)], [("B", 9.0), ("A", 3.0)]),
        ([(1, 2, 5.0, "C", 5), (1, 2, None, None, 1)], [("B", 9.0), ("C", 5.0)]),
    ]
    for n, (rows, want) in enumerate(batches):
        full = [("x", run, batch, time, link, count, 1.0) for run, batch, time, link, count in rows]
        spark.createDataFrame(full, STATS_LOG).write.parquet(f"{log}/b{n}")
        await_all([live.start_top_congested(live.read_log_stream(spark, f"{log}/*"), root, k=2)])
        assert [(r.link, r.avg_density) for r in live.read_top_congested(spark, root).collect()] == want


def test_late_reports_shorten_split_and_end_silences(spark, scratch):
    topic, table = os.path.join(scratch, "topic"), os.path.join(scratch, "table")
    batches = [
        ([("a", 0.0, "A", 1.0), ("a", 5.0, "A", 1.0), ("a", 60.0, "B", 1.0), ("b", 0.0, "A", 1.0)], {("A", 5.0, "B", 60.0)}),
        ([("a", 30.0, "C", 1.0)], {("A", 5.0, "C", 30.0), ("C", 30.0, "B", 60.0)}),
        ([("a", 15.0, "A", 1.0), ("a", 5.0, "A", 1.0)], {("A", 15.0, "C", 30.0), ("C", 30.0, "B", 60.0)}),
        ([("a", 40.0, "C", 1.0), ("a", 50.0, "C", 1.0), ("a", 22.0, "C", 1.0)], set()),
    ]
    for n, (rows, want) in enumerate(batches):
        _send(spark, topic, n, rows)
        await_all([live.start_silences(read_topic_stream(spark, f"{topic}/*"), table, f"{scratch}/c")])
        got = {(r.link, r.last_t, r.next_link, r.next_t) for r in live.read_silences(spark, table).collect()}
        assert got == want


def test_windows_take_late_rows_and_close_at_the_end(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")

    def windows():
        await_all([views.start_windowed_speed(read_topic_stream(spark, f"{topic}/*"), out, f"{scratch}/c")])
        return {(r.window_start, r.records, r.avg_speed) for r in spark.read.parquet(out).collect()}

    _send(spark, topic, 0, [("a", 3000.0, "A", 2.0), ("b", 5.0, "A", 9.0)])
    assert windows() == {(0.0, 1, 9.0)}
    _send(spark, topic, 1, [("c", 1201.0, "A", 4.0)])  # half an hour late
    assert (1200.0, 1, 4.0) not in windows()
    publish(views.end_message(spark), f"{topic}/end", "t")
    assert windows() == {(0.0, 1, 9.0), (1200.0, 1, 4.0), (2_999.0 // 30 * 30 + 30, 1, 2.0)}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_a_replayed_run_reports_every_moving_row(spark, fmt):
    d = sf_dir("sf0.001")
    assert_same_rows(jobs.replay_run_to_link_report(spark, d, store_fmt=fmt), d, linkstats.LINK_REPORT_SQL)
