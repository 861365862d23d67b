import os

import pytest

from roadpulse.schemas import POSITION, STATS_LOG
from roadpulse.sources import stores
from roadpulse.streaming import archive
from roadpulse.streaming.pipeline import StreamStores, current_link_stats, raw_rows


def _run(spark, root, times):
    """Stores of a made-up run with one vehicle on link A at each of ``times``."""
    st = StreamStores(root)
    spark.createDataFrame([("n", 1, "o", "d", t, "A", 0.0, 0.0, 9.0) for t in times], POSITION).write.parquet(st.raw)
    log = [("", 0, 0, t, "A", times.count(t), 9.0) for t in dict.fromkeys(times)]
    stores.write_log_batches(spark.createDataFrame(log, STATS_LOG), st.log)
    return st


def test_runs_are_kept_apart_and_by_hour(spark, scratch):
    kept = os.path.join(scratch, "archive")
    first = _run(spark, os.path.join(scratch, "1"), [5.0, 5.0, 3600.0, None, float("inf"), -5.0])
    second = _run(spark, os.path.join(scratch, "2"), [10.0])
    archive.archive_run(spark, first, kept, 1)
    new = archive.archive_run(spark, second, kept, 2)
    archive.archive_run(spark, first, kept, 1)
    assert {tuple(r) for r in archive.contents(spark, kept, 1).collect()} == {
        (0, 2, 1, 1, 5.0, 5.0), (1, 1, 1, 1, 3600.0, 3600.0), (-1, 1, 1, 1, -5.0, -5.0), (None, 2, 2, 1, None, None),
    }
    assert [tuple(r) for r in archive.contents(spark, kept, 2).collect()] == [(0, 1, 1, 1, 10.0, 10.0)]
    assert not stores.path_exists(spark, new.raw) and not stores.path_exists(spark, new.log)
    assert raw_rows(spark, first).count() == 6 and current_link_stats(spark, first).count() == 5
    hour = archive.archived_positions(spark, kept, 1).where("hour = 1").select("_metadata.file_path", "t")
    assert "(hour" in hour._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("PushedFilters")[0]


def test_an_archive_that_differs_is_refused(spark, scratch, monkeypatch):
    st = _run(spark, os.path.join(scratch, "1"), [5.0, 10.0])
    whole = archive.archived_stats
    monkeypatch.setattr(archive, "archived_stats", lambda *a: whole(*a).where("time > 5"))
    with pytest.raises(RuntimeError):
        archive.archive_run(spark, st, os.path.join(scratch, "archive"), 1)
