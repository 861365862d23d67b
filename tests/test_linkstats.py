import pytest

from roadpulse.errors import MissingColumnError
from roadpulse.operators import linkstats
from roadpulse.plans import trajectory_jobs as jobs
from roadpulse.schemas import POSITION
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (jobs.scan_trajectories, linkstats.SCAN_TRAJECTORIES_SQL, False),
    (jobs.moving_positions, linkstats.MOVING_POSITIONS_SQL, False),
    (jobs.snapshot_at, linkstats.SNAPSHOT_AT_SQL, False),
    (jobs.link_stats, linkstats.LINK_STATS_SQL, False),
    (jobs.link_congestion, linkstats.LINK_CONGESTION_SQL, False),
    (jobs.avg_speed_per_link, linkstats.AVG_SPEED_PER_LINK_SQL, [(1, True, True), (0, False, False)]),
    (jobs.top_congested_links, linkstats.TOP_CONGESTED_LINKS_SQL, [(1, True, True), (0, False, False)]),
    (jobs.top_density_report, linkstats.TOP_DENSITY_REPORT_SQL, [(1, True, True), (0, False, False)]),
    (jobs.link_speed_extremes, linkstats.LINK_SPEED_EXTREMES_SQL, False),
    (jobs.weighted_link_speed, linkstats.WEIGHTED_LINK_SPEED_SQL, False),
    (jobs.platoon_counts, linkstats.PLATOON_COUNTS_SQL, False),
    (jobs.timeline, linkstats.TIMELINE_SQL, False),
    (jobs.moving_per_tick, linkstats.MOVING_PER_TICK_SQL, False),
    (jobs.windowed_link_speed_30s, linkstats.WINDOWED_LINK_SPEED_30S_SQL, False),
    (jobs.link_speed_range_30s, linkstats.LINK_SPEED_RANGE_30S_SQL, False),
    (jobs.hourly_rollup_totals, linkstats.HOURLY_ROLLUP_TOTALS_SQL, False),
    (jobs.speed_histogram_per_link, linkstats.SPEED_HISTOGRAM_PER_LINK_SQL, False),
    (jobs.distinct_vehicles_per_link, linkstats.DISTINCT_VEHICLES_PER_LINK_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, ordered):
    d = sf_dir(folder)
    order = ordered if isinstance(ordered, list) else None
    assert_same_rows(job(spark, d), d, sql, order=order)


def test_approximate_distinct_vehicles_are_within_five_percent(spark):
    d = sf_dir("sf0.01")
    exact = {(r.hour, r.link): r.vehicles for r in jobs.distinct_vehicles_per_link(spark, d).collect()}
    found = {(r.hour, r.link): r.vehicles_estimate for r in jobs.approx_distinct_vehicles_per_link(spark, d).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_quantiles_are_speeds_of_the_right_rank(spark):
    d = sf_dir("sf0.001")
    speeds = {}
    for r in jobs.moving_positions(spark, d).select("link", "v").collect():
        speeds.setdefault(r.link, []).append(r.v)
    found = jobs.speed_quantiles_per_link(spark, d).collect()
    assert {r.link: r.records for r in found} == {link: len(v) for link, v in speeds.items()}
    for r in found:
        for q, value in ((0.5, r.p50), (0.85, r.p85)):
            assert value in speeds[r.link]
            rank = sum(v <= value for v in speeds[r.link])
            assert abs(rank - q * r.records) <= 0.01 * r.records + speeds[r.link].count(value)


def test_scan_casts_what_fits_and_fills_what_is_missing(spark, scratch):
    # made-up export with text for numbers and without most columns
    spark.createDataFrame([("5.0", "7"), ("oops", None)], "t string, dn string").write.parquet(f"{scratch}/trajectories.parquet")
    rows = jobs.scan_trajectories(spark, scratch)
    assert rows.schema == POSITION and {(r.t, r.dn, r.link) for r in rows.collect()} == {(5.0, 7, None), (None, None, None)}
    spark.createDataFrame([(1.0,)], "v double").write.parquet(f"{scratch}/b/trajectories.parquet")
    with pytest.raises(MissingColumnError):
        jobs.scan_trajectories(spark, f"{scratch}/b")
