import pytest

from roadpulse.operators import timeseries
from roadpulse.plans import timeseries_jobs as jobs
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (jobs.jam_episodes, timeseries.JAM_EPISODES_SQL),
    (jobs.rolling_link_speed, timeseries.ROLLING_LINK_SPEED_SQL),
    (jobs.speed_anomalies, timeseries.SPEED_ANOMALIES_SQL),
    (jobs.congestion_propagation, timeseries.CONGESTION_PROPAGATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_propagation_band_edges(spark):
    # Made-up network and episodes: U feeds L; upstream jams at lag 0, 300 and 301.
    links = spark.createDataFrame(
        [("U", "a", "b", 100.0, 10.0, 0.2, 1, None), ("L", "b", "c", 100.0, 10.0, 0.2, 1, None)],
        "link string, from_node string, to_node string, length double, free_flow_speed double, "
        "jam_density double, lanes int, signal_group int",
    )
    eps = spark.createDataFrame(
        [("L", 600.0), ("U", 600.0), ("U", 900.0), ("U", 901.0), ("U", 599.0)], "link string, start_t double"
    )
    got = sorted((r.upstream_start_t, r.lag) for r in timeseries.congestion_propagation(eps, links).collect())
    assert got == [(600.0, 0.0), (900.0, 300.0)]
