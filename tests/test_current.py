import os

import pytest

from roadpulse.errors import MissingColumnError
from roadpulse.operators import statslog
from roadpulse.plans import log_jobs
from roadpulse.schemas import POSITION, STATS_LOG
from roadpulse.sources import current, stores
from roadpulse.sources.tables import read_positions
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir


def _rows(df):
    return sorted(rows_of_spark(df.select(*current.COLUMNS)), key=repr)


def test_every_merge_equals_full_compaction(spark, scratch):
    """Made-up batches: revisions, values without a time, a second run, and a batch that is written again."""
    log, table = os.path.join(scratch, "the log"), os.path.join(scratch, "current")
    batches = [
        [(7, 0, 5.0, "A", 2, 35.0), (7, 0, 4000.0, "B", 1, 30.0), (7, 0, None, None, 1, None)],
        [(7, 1, 5.0, "A", 3, 25.0), (7, 1, None, None, 2, 1.0)],
        [(8, 0, 5.0, "A", 9, 1.0), (7, 2, 9000.0, "A", 1, 2.0)],
        [(7, 1, 10.0, "A", 5, 5.0)],  # batch 1 again, without the values it had
        [(7, 3, 4000.0, "B", 4, 3.0)],
    ]
    read = []
    for rows in batches:
        rows = spark.createDataFrame([("", *r) for r in rows], STATS_LOG).coalesce(1)
        stores.write_log_batches(rows, log, unique=True)
        read.append(current.merge_log(spark, log, table))
        assert _rows(current.read_current(spark, table)) == _rows(statslog.compact_stats_log(stores.read_log(spark, log)))
    assert read[1] == 1 and read[3] > 1 and read[4] == 1
    assert current.merge_log(spark, log, table) == 0


def test_merge_after_one_that_was_cut_short(spark, scratch, monkeypatch):
    def stopped(log):
        raise InterruptedError

    log, table = os.path.join(scratch, "log"), os.path.join(scratch, "current")
    for k in range(2):
        stores.write_log_batches(spark.createDataFrame([("", 1, k, 5.0 * k, "A", k, 1.0)], STATS_LOG), log)
        if k == 0:
            current.merge_log(spark, log, table)
    with monkeypatch.context() as broken:
        broken.setattr(current, "compact_stats_log", stopped)
        with pytest.raises(InterruptedError):
            current.merge_log(spark, log, table)
    assert current.merge_log(spark, log, table) == 2
    assert _rows(current.read_current(spark, table)) == _rows(statslog.compact_stats_log(stores.read_log(spark, log)))


def test_other_hours_are_not_read(spark, scratch):
    log, table = os.path.join(scratch, "log"), os.path.join(scratch, "current")
    rows = [("", 1, 0, 600.0 * k, "A", k, 1.0) for k in range(60)]
    stores.write_log_batches(spark.createDataFrame(rows, STATS_LOG), log)
    current.merge_log(spark, log, table)
    some = current.read_current(spark, table, since=7200, until=10000)
    assert sorted(r.time for r in some.collect()) == [7200.0, 7800.0, 8400.0, 9000.0, 9600.0]
    scan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in scan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_log_matches_sql(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(log_jobs.merged_stats_log(spark, d), d, statslog.COMPACT_STATS_LOG_SQL)


@pytest.mark.parametrize(
    "fmt, name, text",
    [
        ("csv", "header", "t,v,name,dn\n5.0,fast,a,5\n10,2.5,b,x\n"),
        ("json", None, '{"v": "fast", "name": "a", "dn": 5, "t": 5.0}\n{"t": 10, "v": 2.5, "name": "b", "dn": "x"}\n'),
    ],
)
def test_text_formats_are_read_on_the_declared_schema(spark, scratch, fmt, name, text):
    """Made-up rows with values of the wrong type and columns that are not there."""
    options = {name: "true"} if name else None
    path = os.path.join(scratch, "positions")
    with open(path, "w") as f:
        f.write(text)
    found = read_positions(spark, path, fmt, options)
    assert [f.dataType for f in found.schema] == [f.dataType for f in POSITION]
    assert {(r.name, r.dn, r.t, r.v, r.link) for r in found.collect()} == {("a", 5, 5.0, None, None), ("b", None, 10.0, 2.5, None)}
    with open(path + "-2", "w") as f:
        f.write(text.replace("t,", "time,", 1).replace('"t"', '"time"'))
    with pytest.raises(MissingColumnError):
        read_positions(spark, path + "-2", fmt, options)
