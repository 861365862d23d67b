"""Graph operators over the road network: strongly connected parts and route times.

Both are relaxations repeated to a fixed point. A step joins the current labels
to the edges and keeps the least label per node. Every node has an edge to
itself, so its own label is among the candidates and a step refers to its input
once: the plan grows by one join and one grouped minimum a step. Steps follow
shortcuts, edges that stand for up to ``2 ** doublings`` links, so that few of
them cross the network. After ``STEPS_PER_SAVE`` steps the labels go to the
session's checkpoint folder, which cuts the lineage, and the loop ends once one
more step would change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import bounded_broadcast, saved

# A road node has few neighbours, so its surroundings grow with the square of the
# distance: about 140 nodes lie within 8 links on a grid.
DOUBLINGS = 3
STEPS_PER_SAVE = 8


def _fixpoint(labels: DataFrame, step: Callable[[DataFrame], DataFrame], jump: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply ``step`` until the labels stay as they are; ``jump`` goes before each saved run of steps."""
    current = saved(labels)
    while True:
        after = jump(current) if jump else current
        for _ in range(STEPS_PER_SAVE):
            after = step(after)
        current = saved(after)
        if step(current).join(current, current.columns, "left_anti").isEmpty():
            return current


def _shortcuts(nodes: DataFrame, edges: DataFrame, doublings: int = DOUBLINGS) -> DataFrame:
    """Least weight between nodes at most ``2 ** doublings`` edges apart, each node to itself included.

    ``edges`` has columns src, dst and weight.
    """
    itself = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("weight"))
    near = edges.unionByName(itself)
    near = near.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    for _ in range(doublings):
        near = saved(near)
        onward = near.select(F.col("src").alias("dst"), F.col("dst").alias("far"), F.col("weight").alias("more"))
        near = (
            near.join(onward, "dst")
            .groupBy("src", F.col("far").alias("dst"))
            .agg(F.min(F.col("weight") + F.col("more")).alias("weight"))
        )
    return bounded_broadcast(saved(near))


def _least_names(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node, the least name among the nodes that reach it along ``edges`` (itself included).

    Besides the steps, a node labelled ``c`` takes the label of node ``c``, since
    whatever reaches ``c`` reaches the node too. That halves the distance left, so
    long paths take few saved runs.
    """
    near = _shortcuts(nodes, edges.select("src", "dst", F.lit(0.0).alias("weight"))).select(F.col("src").alias("node"), "dst")

    def step(labels: DataFrame) -> DataFrame:
        return labels.join(near, "node").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("label"))

    def jump(labels: DataFrame) -> DataFrame:
        via = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        return labels.join(via, "label").select("node", F.col("far").alias("label"))

    return _fixpoint(nodes.select("node", F.col("node").alias("label")), step, jump)


def edges_of(road_links: DataFrame) -> DataFrame:
    return road_links.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull()).select(
        F.col("from_node").alias("src"), F.col("to_node").alias("dst")
    ).distinct()


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _among(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges that both start and end at one of ``nodes``."""
    return saved(
        edges.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi").join(
            nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"
        ).select("src", "dst")
    )


def strongly_connected(road_links: DataFrame) -> DataFrame:
    """Per node: ``component`` (least node name in its strongly connected part) and its ``size``.

    Forward-backward colouring. Nodes with no edge in from, or none out to, the
    remaining nodes are parts of their own and are set aside first. Every other
    node's colour becomes the least name among the nodes that reach it. The nodes
    of one colour that reach the node it is named after form that node's part: the
    same search, backwards along the edges within a colour, gives them that name.
    They are removed and the rest coloured again until none remain.
    """
    edges = saved(edges_of(road_links))
    remaining = saved(nodes_of(edges))
    parts = []
    while not remaining.isEmpty():
        # A node without an edge in or without an edge out lies on no cycle.
        cyclic = saved(
            remaining.join(edges.select(F.col("src").alias("node")), "node", "left_semi").join(
                edges.select(F.col("dst").alias("node")), "node", "left_semi"
            )
        )
        alone = remaining.join(cyclic, "node", "left_anti")
        parts.append(alone.select("node", F.col("node").alias("component")))
        edges = _among(edges, cyclic)

        colour = _least_names(cyclic, edges)
        src_colour = colour.select(F.col("node").alias("src"), F.col("label").alias("colour"))
        dst_colour = colour.select(F.col("node").alias("dst"), F.col("label").alias("colour"))
        within = edges.join(src_colour, "src").join(dst_colour, ["dst", "colour"])
        back = _least_names(colour, saved(within.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
        found = saved(back.join(colour, ["node", "label"]).select("node", F.col("label").alias("component")))
        parts.append(found)
        remaining = saved(cyclic.join(found, "node", "left_anti"))
        edges = _among(edges, remaining)
    comp = parts[0]
    for p in parts[1:]:
        comp = comp.unionByName(p)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", "size")


def shortest_times(edges: DataFrame, sources: DataFrame, doublings: int = DOUBLINGS) -> DataFrame:
    """Least total weight from every one of ``sources`` to each node it reaches (Bellman-Ford over DataFrames).

    ``edges`` has columns src, dst and weight (not negative; an edge without one
    cannot be used), ``sources`` a column source. Returns source, node and
    travel_time, 0 for a source itself; a source outside the network has no rows.
    Shortcuts save steps but widen each: use fewer ``doublings`` for many sources.
    """
    edges = saved(edges.select("src", "dst", "weight"))
    nodes = nodes_of(edges)
    usable = edges.where(F.col("weight").isNotNull())
    near = _shortcuts(nodes, usable, doublings).withColumnRenamed("src", "node")

    def step(times: DataFrame) -> DataFrame:
        return times.join(near, "node").groupBy("source", F.col("dst").alias("node")).agg(
            F.min(F.col("travel_time") + F.col("weight")).alias("travel_time")
        )

    start = sources.select("source").distinct().join(nodes.withColumnRenamed("node", "source"), "source", "left_semi")
    return _fixpoint(start.select("source", F.col("source").alias("node"), F.lit(0.0).alias("travel_time")), step)


def free_flow_weights(road_links: DataFrame) -> DataFrame:
    """Edge weights: seconds to drive a link's length at its free-flow speed."""
    return road_links.where(F.col("from_node").isNotNull() & F.col("to_node").isNotNull()).select(
        "link",
        F.col("from_node").alias("src"),
        F.col("to_node").alias("dst"),
        F.try_divide("length", "free_flow_speed").alias("weight"),
    )


def link_weights(road_links: DataFrame, traversal_times: DataFrame) -> DataFrame:
    """Edge weights: mean complete-traversal time of a link, else its time at free-flow speed."""
    return free_flow_weights(road_links).join(traversal_times, "link", "left").select(
        "src", "dst", F.coalesce("avg_duration", "weight").alias("weight")
    )


def travel_time_index(trips: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per origin and destination of ``trips``: how much longer they take than an empty network allows.

    ``trips`` has columns orig, dest and trip_time. ``free_flow_time`` is the time
    of the fastest path whether or not a vehicle drove it, null where there is none.
    Trips are grouped first, so the paths are sought once for each origin.
    """
    pairs = saved(
        trips.groupBy("orig", "dest").agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_time").alias("avg_trip_time"))
    )
    origins = pairs.select(F.col("orig").alias("source")).where("source IS NOT NULL")
    free = shortest_times(free_flow_weights(road_links), origins, doublings=1).select(
        F.col("source").alias("orig"), F.col("node").alias("dest"), F.col("travel_time").alias("free_flow_time")
    )
    index = F.when(F.col("free_flow_time") != 0, F.try_divide("avg_trip_time", "free_flow_time"))
    return pairs.join(free, ["orig", "dest"], "left").withColumn("time_index", index)


def closure_impact(trips: DataFrame, road_links: DataFrame, closed_node: str) -> DataFrame:
    """Per origin and destination of ``trips``: the fastest time in an empty network, and that without ``closed_node``.

    Both networks are searched at once, as parts of one graph that no edge connects: names of
    nodes start with ``o`` in the open network and with ``c`` where the junction is closed.
    """
    links = free_flow_weights(road_links)
    usable = (F.col("src") != closed_node) & (F.col("dst") != closed_node)
    marked = lambda column, mark: F.concat(F.lit(mark), F.col(column))
    part = lambda mark, weight: links.select(marked("src", mark).alias("src"), marked("dst", mark).alias("dst"), weight.alias("weight"))
    edges = part("o", F.col("weight")).unionByName(part("c", F.when(usable, F.col("weight"))))

    pairs = saved(trips.groupBy("orig", "dest").agg(F.count(F.lit(1)).alias("trips")))
    sources = pairs.where("orig IS NOT NULL").select(F.explode(F.array(marked("orig", "o"), marked("orig", "c"))).alias("source"))
    times = saved(shortest_times(edges, sources.where(F.col("source") != "c" + closed_node), doublings=1))
    for mark, name in (("o", "open_time"), ("c", "closed_time")):
        found = times.where(F.col("source").startswith(mark)).select(
            F.expr("substring(source, 2)").alias("orig"), F.expr("substring(node, 2)").alias("dest"), F.col("travel_time").alias(name)
        )
        pairs = pairs.join(found, ["orig", "dest"], "left")
    detour = F.when(F.col("open_time") != 0, F.col("closed_time") / F.col("open_time"))
    return pairs.withColumn("detour_factor", detour)
