import os

import pytest

from roadpulse.errors import NotFoundError
from roadpulse.operators import statslog
from roadpulse.plans import log_jobs as jobs
from roadpulse.schemas import STATS_LOG
from roadpulse.sources import stores
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

ORDER_DENSITY = [(1, True, True), (0, False, False)]
CASES = [
    (jobs.compact_stats_log, statslog.COMPACT_STATS_LOG_SQL, None),
    (jobs.idempotent_stats_log, statslog.IDEMPOTENT_STATS_LOG_SQL, None),
    (jobs.congestion_from_stats_log, statslog.CONGESTION_FROM_STATS_LOG_SQL, ORDER_DENSITY),
    (jobs.avg_speed_from_stats_log, statslog.AVG_SPEED_FROM_STATS_LOG_SQL, ORDER_DENSITY),
    (jobs.congestion_from_raw_log, statslog.CONGESTION_FROM_RAW_LOG_SQL, None),
    (jobs.latest_stats, statslog.LATEST_STATS_SQL, None),
    (jobs.revision_overcount, statslog.REVISION_OVERCOUNT_SQL, None),
    (jobs.stats_log_run_summary, statslog.STATS_LOG_RUN_SUMMARY_SQL, None),
    (jobs.stats_log_revision_diff, statslog.REVISION_CHANGES_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, order):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), d, sql, order=order)


def test_latest_stats_is_ordered(spark):
    rows = rows_of_spark(jobs.latest_stats(spark, sf_dir("odd"), 100))
    times = [r[0] for r in rows]
    assert len(rows) == 100 and None not in times and times == sorted(times, reverse=True)


def _log_rows():
    # Made-up log: batch 1 of run 7 is written twice (a retry); key (5, A) is revised in batch 1.
    return [
        ("a1", 7, 0, 5.0, "A", 2, 35.0),
        ("a2", 7, 0, 5.0, "B", 1, 30.0),
        ("a3", 7, 1, 5.0, "A", 3, 25.0),
        ("a4", 7, 1, 10.0, "A", 1, 45.0),
        ("a5", 7, 1, 5.0, "A", 3, 25.0),
        ("a6", 7, 1, None, None, 1, None),
    ]


def test_upsert_is_idempotent(spark, scratch):
    log = spark.createDataFrame(_log_rows(), STATS_LOG)
    path = os.path.join(scratch, "log")
    stores.write_log_batches(log, path)
    first = sorted(rows_of_spark(stores.read_log(spark, path)), key=repr)
    stores.write_log_batches(log.where("batch_id = 1"), path)
    again = sorted(rows_of_spark(stores.read_log(spark, path)), key=repr)
    assert first == again and len(first) == 5
    # one row of a batch replaces its own key only
    stores.write_log_batches(log.where("batch_id = 1 and time = 10.0"), path)
    assert sorted(rows_of_spark(stores.read_log(spark, path)), key=repr) == first
    compacted = {(r.time, r.link): (r.vcount, r.batch_id) for r in statslog.compact_stats_log(log).collect()}
    assert compacted == {(5.0, "A"): (3, 1), (5.0, "B"): (1, 0), (10.0, "A"): (1, 1), (None, None): (1, 1)}


def test_raw_log_double_counts(spark):
    log = spark.createDataFrame(_log_rows(), STATS_LOG)
    raw = {r.link: r.total_records for r in statslog.congestion_from_raw_log(log).collect()}
    cur = {r.link: r.total_records for r in statslog.avg_speed_from_log(log).collect()}
    assert raw["A"] == 9 and cur["A"] == 4


def test_revision_changes_fold_retries(spark):
    log = spark.createDataFrame(_log_rows(), STATS_LOG)
    got = {(r.time, r.link): r for r in statslog.revision_changes(log).collect()}
    a = got[(5.0, "A")]
    assert (a.revisions, a.first_batch, a.last_batch, a.vcount_change, a.vspeed_change) == (2, 0, 1, 1, -10.0)
    b = got[(5.0, "B")]
    assert (b.revisions, b.vcount_change, b.vspeed_change) == (1, 0, 0.0)
    assert got[(None, None)].vspeed_change is None and len(got) == 4


def test_empty_log_is_not_found(spark, scratch):
    path = os.path.join(scratch, "empty")
    os.makedirs(path)
    spark.createDataFrame([], STATS_LOG).write.mode("overwrite").parquet(os.path.join(path, "stats_revisions.parquet"))
    with pytest.raises(NotFoundError):
        jobs.latest_stats(spark, path)
    with pytest.raises(NotFoundError):
        jobs.congestion_from_stats_log(spark, path)


def test_sample_stats_is_sub_multiset(spark):
    d = sf_dir("sf0.001")
    got = jobs.sample_stats(spark, d, 100)
    assert got.count() == 100
    assert got.exceptAll(jobs.stats_log(spark, d).select("time", "link", "vcount", "vspeed")).count() == 0


def test_congestion_across_runs(spark):
    # made-up log: run 1 revises (5, A) and writes one batch twice; run 2 never sees B
    rows = [
        ("1", 1, 0, 5.0, "A", 2, 1.0), ("2", 1, 1, 5.0, "A", 4, 1.0), ("3", 1, 1, 5.0, "A", 4, 1.0),
        ("4", 1, 1, None, "A", 8, 1.0), ("5", 1, 1, 5.0, "B", 9, 1.0), ("6", 1, 1, None, None, 99, None),
        ("7", 2, 0, 5.0, "A", 2, 1.0),
    ]
    found = statslog.congestion_across_runs(spark.createDataFrame(rows, STATS_LOG), top=1)
    assert sorted(map(tuple, found.collect())) == [("A", 2, 4.0, 2.0, 6.0, 1), ("B", 1, 9.0, 9.0, 9.0, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_congestion_across_runs_of_stored_log(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(jobs.congestion_across_runs(spark, d), d, statslog.CONGESTION_ACROSS_RUNS_SQL)


def test_batches_of_a_bulk_load_share_folders(spark, scratch):
    rows = [("", 7, k, 5.0 * (k % 4), "A", k, float(k)) for k in range(25)]
    log, path = spark.createDataFrame(rows, STATS_LOG), os.path.join(scratch, "log")
    stores.write_log_batches(log, path, span=10)
    assert sorted(os.listdir(f"{path}/run_id=7")) == ["batches=0", "batches=1", "batches=2"]
    # a single batch that is written again leaves the others of its folder alone
    stores.write_log_batches(log.where("batch_id = 13"), path, span=10)
    assert sorted((r.batch_id, r.time, r.vcount) for r in stores.read_log(spark, path).collect()) == [(k, 5.0 * (k % 4), k) for k in range(25)]


def test_merged_log_has_a_folder_for_each_part(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: scratch)
    log = spark.createDataFrame([("", run, k, 5.0 * (k % 7), "A", k, 1.0) for run in (1, 2) for k in range(40)], STATS_LOG)
    log.write.parquet(f"{scratch}/stats_revisions.parquet")
    merged = jobs.merged_stats_log(spark, scratch)
    assert sorted(rows_of_spark(merged)) == sorted(rows_of_spark(statslog.compact_stats_log(log)))
    assert [len(os.listdir(f"{scratch}/log/run_id={run}")) for run in (1, 2)] == [4, 4]
