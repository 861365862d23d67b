from roadpulse.schemas import POSITION, STATS_LOG
from roadpulse.sources import stores
from roadpulse.streaming import repair
from roadpulse.streaming.pipeline import StreamStores, current_link_stats


def test_only_gaps_are_repaired(spark, scratch):
    """Made-up stores: the statistics miss a row of (5, A), all of (10, B) and one without a time."""
    st = StreamStores(scratch)
    seen = [(5.0, "A", 10.0), (5.0, "A", 20.0), (5.0, "B", 8.0), (10.0, "B", 3.0), (None, None, None), (None, None, 4.0)]
    raw = spark.createDataFrame([("n", 1, "o", "d", t, link, 0.0, 0.0, v) for t, link, v in seen], POSITION)
    raw.write.parquet(st.raw)
    log = [("", 0, 0, 5.0, "A", 1, 10.0), ("", 0, 1, 5.0, "B", 1, 8.0), ("", 0, 1, None, None, 1, None)]
    stores.write_log_batches(spark.createDataFrame(log, STATS_LOG), st.log)
    found = {tuple(r) for r in repair.repair_statistics(spark, st).collect()}
    assert found == {(5.0, "A", 1, 2, 15.0), (10.0, "B", 0, 1, 3.0), (None, None, 1, 2, 4.0)}
    now = {tuple(r) for r in current_link_stats(spark, st).collect()}
    assert now == {(5.0, "A", 2, 15.0), (5.0, "B", 1, 8.0), (10.0, "B", 1, 3.0), (None, None, 2, 4.0)}
    assert repair.repair_statistics(spark, st).isEmpty()
    # the stream goes on with its own next batch, and what it changes is settled by another repair
    more = raw.where("link = 'B' and t = 10")
    more.write.mode("append").parquet(st.raw)
    stores.write_log_batches(spark.createDataFrame([("", 0, 2, 10.0, "B", 1, 3.0)], STATS_LOG), st.log)
    assert [tuple(r) for r in repair.repair_statistics(spark, st).collect()] == [(10.0, "B", 1, 2, 3.0)]
