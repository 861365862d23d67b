import pytest

from roadpulse.operators import network
from roadpulse.plans import network_jobs as jobs
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (jobs.congestion_index_hourly, network.CONGESTION_INDEX_HOURLY_SQL),
    (jobs.slowest_links_per_hour, network.SLOWEST_LINKS_PER_HOUR_SQL),
    (jobs.link_density_per_km, network.LINK_DENSITY_PER_KM_SQL),
    (jobs.stopped_queue_per_link, network.STOPPED_QUEUE_PER_LINK_SQL),
    (jobs.network_coverage, network.NETWORK_COVERAGE_SQL),
    (jobs.fundamental_diagram, network.FUNDAMENTAL_DIAGRAM_SQL),
    (jobs.headway_stats_per_link, network.HEADWAY_STATS_PER_LINK_SQL),
    (jobs.hourly_network_summary, network.HOURLY_NETWORK_SUMMARY_SQL),
    (jobs.network_time_loss, network.TIME_LOSS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), d, sql)


def test_network_join_is_broadcast(spark):
    plan = jobs.congestion_index_hourly(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
