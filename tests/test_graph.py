import heapq

from roadpulse.operators import graph, trips
from roadpulse.plans import graph_jobs as jobs
from roadpulse.plans.network_jobs import road_links
from roadpulse.plans.trajectory_jobs import positions
from tests.conftest import sf_dir

LINK_SCHEMA = (
    "link string, from_node string, to_node string, length double, free_flow_speed double, "
    "jam_density double, lanes int, signal_group int"
)


def _brute_scc(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    succ = {n: set() for n in nodes}
    for a, b in edges:
        succ[a].add(b)

    def reach(n):
        seen, todo = {n}, [n]
        while todo:
            for m in succ[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        return seen

    r = {n: reach(n) for n in nodes}
    out = {}
    for n in nodes:
        comp = {m for m in nodes if m in r[n] and n in r[m]}
        out[n] = (min(comp), len(comp))
    return out


def test_scc_small_graph(spark):
    # Made-up network: a 3-cycle, a 2-cycle hanging off it, a source and a sink.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("s", "a"), ("e", "z")]
    links = spark.createDataFrame([(x + y, x, y, 1.0, 1.0, 0.2, 1, None) for x, y in pairs], LINK_SCHEMA)
    got = {r.node: (r.component, r.size) for r in graph.strongly_connected(links).collect()}
    assert got == _brute_scc(pairs)


def test_scc_matches_brute_force_on_network(spark):
    rl = road_links(spark, sf_dir("sf0.001"))
    pairs = [(r.from_node, r.to_node) for r in rl.collect()]
    got = {r.node: (r.component, r.size) for r in jobs.network_reachability(spark, sf_dir("sf0.001")).collect()}
    assert got == _brute_scc(pairs)


def test_fastest_routes_match_dijkstra(spark):
    d = sf_dir("sf0.001")
    w = graph.link_weights(road_links(spark, d), trips.complete_traversal_times(positions(spark, d))).collect()
    adj = {}
    for r in w:
        adj.setdefault(r.src, []).append((r.dst, r.weight))
    dist, heap = {"M01": 0.0}, [(0.0, "M01")]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for v, wt in adj.get(u, []):
            if du + wt < dist.get(v, float("inf")):
                dist[v] = du + wt
                heapq.heappush(heap, (dist[v], v))
    got = {r.node: r.travel_time for r in jobs.fastest_route_times(spark, d).collect()}
    assert set(got) == set(dist)
    for n, t in dist.items():
        assert abs(got[n] - t) <= 1e-6 * max(1.0, t)


def test_travel_time_index_of_a_made_up_network(spark):
    # a -> b -> c takes 1 + 2 s, the direct a -> c 5 s; d has no way in, and x is no node
    links = [("a", "b", 10.0), ("b", "c", 20.0), ("a", "c", 50.0), ("d", "a", 10.0), ("c", "a", None)]
    links = spark.createDataFrame([(a + b, a, b, n, 10.0, 0.2, 1, None) for a, b, n in links], LINK_SCHEMA)
    driven = [("a", "c", 6.0), ("a", "c", 12.0), ("a", "a", 4.0), ("a", "d", 4.0), ("x", "x", 4.0), ("b", "a", 1.0), (None, "a", 2.0)]
    found = graph.travel_time_index(spark.createDataFrame(driven, "orig string, dest string, trip_time double"), links)
    assert found.columns == ["orig", "dest", "trips", "avg_trip_time", "free_flow_time", "time_index"]
    assert {tuple(r) for r in found.collect()} == {
        ("a", "c", 2, 9.0, 3.0, 3.0), ("a", "a", 1, 4.0, 0.0, None), ("a", "d", 1, 4.0, None, None),
        ("x", "x", 1, 4.0, None, None), ("b", "a", 1, 1.0, None, None), (None, "a", 1, 2.0, None, None),
    }


def test_index_counts_every_finished_trip(spark):
    d = sf_dir("sf0.001")
    trips_done = trips.trip_summaries(positions(spark, d)).where("trip_time IS NOT NULL").count()
    assert sum(r.trips for r in jobs.od_travel_time_index(spark, d).collect()) == trips_done


def test_closed_junction_of_a_made_up_network(spark):
    # a -> b -> c takes 1 + 2 s, the direct a -> c 6 s; only b leads to d, and x is no node
    links = [("a", "b", 10.0), ("b", "c", 20.0), ("a", "c", 60.0), ("b", "d", 10.0), ("c", "b", 10.0)]
    links = spark.createDataFrame([(a + b, a, b, n, 10.0, 0.2, 1, None) for a, b, n in links], LINK_SCHEMA)
    driven = [("a", "c"), ("a", "c"), ("a", "d"), ("a", "b"), ("b", "b"), ("b", "c"), ("d", "d"), ("c", "a"), ("x", "x"), (None, "a")]
    found = graph.closure_impact(spark.createDataFrame(driven, "orig string, dest string"), links, "b")
    assert found.columns == ["orig", "dest", "trips", "open_time", "closed_time", "detour_factor"]
    assert {tuple(r) for r in found.collect()} == {
        ("a", "c", 2, 3.0, 6.0, 2.0), ("a", "d", 1, 2.0, None, None), ("a", "b", 1, 1.0, None, None), ("b", "b", 1, 0.0, None, None),
        ("b", "c", 1, 2.0, None, None), ("d", "d", 1, 0.0, 0.0, None), ("c", "a", 1, None, None, None),
        ("x", "x", 1, None, None, None), (None, "a", 1, None, None, None),
    }


def test_closure_counts_every_vehicle(spark):
    d = sf_dir("sf0.001")
    found = jobs.junction_closure_impact(spark, d).collect()
    assert sum(r.trips for r in found) == positions(spark, d).select("name").distinct().count()
    assert all(r.closed_time is None or r.closed_time >= r.open_time for r in found)
