import os

import pytest

from roadpulse.operators import quality, trips
from roadpulse.plans import trip_jobs as jobs
from roadpulse.schemas import POSITION
from tests.conftest import assert_same_rows, rows_of_sql, sf_dir

CASES = [
    (jobs.link_traversals, trips.LINK_TRAVERSALS_SQL, None),
    (jobs.link_travel_time_stats, trips.LINK_TRAVEL_TIME_STATS_SQL, None),
    (jobs.trip_summaries, trips.TRIP_SUMMARIES_SQL, None),
    (jobs.od_matrix_hourly, trips.OD_MATRIX_HOURLY_SQL, None),
    (jobs.turning_movements, trips.TURNING_MOVEMENTS_SQL, None),
    (jobs.top_routes, trips.TOP_ROUTES_SQL, [(0, False, False)]),
    (jobs.vehicle_latest_state, trips.VEHICLE_LATEST_STATE_SQL, None),
    (jobs.origin_waiting_queue, trips.ORIGIN_WAITING_QUEUE_SQL, None),
    (jobs.completed_trips_per_interval, trips.COMPLETED_TRIPS_PER_INTERVAL_SQL, None),
    (jobs.dedup_trajectories, quality.DEDUP_TRAJECTORIES_SQL, None),
    (jobs.validate_trajectories, quality.VALIDATE_TRAJECTORIES_SQL, None),
    (jobs.trajectory_quality_report, quality.TRAJECTORY_QUALITY_REPORT_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, order):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), d, sql, order=order)


def test_traversal_runs_split_on_link_change(spark):
    # A made-up vehicle: A, A, marker, A, B, A gives runs A (3 rows), B, A.
    rows = [
        ("7", 5, "o", "d", 0.0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
        ("7", 5, "o", "d", 5.0, "A", 1.0, -1.0, 3.0),
        ("7", 5, "o", "d", 10.0, "A", 9.0, -1.0, 0.0),
        ("7", 5, "o", "d", 15.0, "trip_end", -1.0, -1.0, -1.0),
        ("7", 5, "o", "d", 20.0, "A", 1.0, -1.0, 2.0),
        ("7", 5, "o", "d", 25.0, "B", 1.0, -1.0, 2.0),
        ("7", 5, "o", "d", 25.0, "B", 1.0, -1.0, 2.0),
        ("7", 5, "o", "d", 30.0, "A", 1.0, -1.0, 2.0),
    ]
    from roadpulse.schemas import POSITION

    df = spark.createDataFrame(rows, POSITION)
    got = sorted((r.link, r.entry_t, r.exit_t, r.duration, r.records, r.stopped_records) for r in trips.link_traversals(df).collect())
    assert got == [("A", 5.0, 20.0, 20.0, 3, 1), ("A", 30.0, 30.0, 5.0, 1, 0), ("B", 25.0, 25.0, 5.0, 1, 0)]
    moves = sorted(tuple(r) for r in trips.turning_movements(df).collect())
    assert moves == [("A", "B", 1, 1), ("B", "A", 1, 1)]


def test_write_validated_splits_rows(spark, scratch):
    d = sf_dir("odd")
    clean, quar = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    jobs.write_validated_trajectories(spark, d, clean, quar)
    n_ok = spark.read.parquet(clean).count()
    q = spark.read.parquet(quar)
    want = dict(rows_of_sql(d, f"SELECT status, count(*) FROM ({quality.VALIDATE_TRAJECTORIES_SQL}) v GROUP BY 1"))
    assert n_ok == want.get("ok", 0)
    assert {r.status: r["count"] for r in q.groupBy("status").count().collect()} == {k: v for k, v in want.items() if k != "ok"}


def test_writing_without_repeats_twice_keeps_each_row_once(spark, scratch):
    d = sf_dir("odd")
    for _ in range(2):
        jobs.write_dedup_trajectories(spark, d, f"{scratch}/out")
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), d, quality.DEDUP_TRAJECTORIES_SQL)


@pytest.mark.parametrize("job", [quality.dedup_trajectories, quality.trajectory_quality_report])
def test_rows_are_not_grouped_where_they_are_read(spark, job):
    row = ("a", 1, "x", "y", 5.0, "L", 0.0, float("nan"), 2.0)
    rows = spark.createDataFrame([row, row[:6] + (-0.0,) + row[7:], row[:4] + (10.0,) + row[5:]], POSITION)
    plan = job(rows)._jdf.queryExecution().sparkPlan().toString()
    dealt = plan.index("REPARTITION_BY_COL")
    assert "keys=[name" in plan[:dealt] and "keys=[name" not in plan[dealt:]
    assert quality.dedup_trajectories(rows).count() == 2
