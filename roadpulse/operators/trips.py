"""Per-vehicle operators: link traversals, trips, turns and routes.

Everything here starts from ``vehicle_runs``: the distinct rows of each
vehicle, hash-partitioned by ``name`` once and sorted by ``t`` inside one
window pass. A vehicle holds at most one distinct row per instant, so a
partition of the window is bounded by the run length over the time step,
however large the table grows. All later steps (per-run and per-vehicle
aggregates) reuse that partitioning, so the whole family costs two
shuffles of the positions: one folding repeated rows, one by vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.positions import on_link


def _by_vehicle(end: int | None = None):
    """Window over one vehicle's rows: whole partition, or ordered by ``t`` up to ``end``."""
    w = Window.partitionBy("name")
    return w if end is None else w.orderBy("t").rowsBetween(Window.unboundedPreceding, end)


def distinct_by_vehicle(positions: DataFrame, *more: str) -> DataFrame:
    """Name, ``t``, link and ``more`` columns without repeats, partitioned by ``name`` so per-vehicle steps need no further shuffle.

    The distinct runs first, as a partial aggregate, so copies of a row are
    folded on the map side: however many copies one vehicle's rows have,
    only its distinct rows reach its partition.
    """
    return positions.select("name", "t", "link", *more).distinct().repartition("name")


def vehicle_runs(positions: DataFrame, *more: str) -> DataFrame:
    """Distinct rows of each vehicle (name, ``t``, link and ``more`` columns) with its link runs.

    Rows with a null or marker link are kept (trips need them) but never
    start or extend a run. Added columns:

    * ``first_t``, ``last_t``: least and greatest ``t`` of the vehicle;
    * ``prev_link``: link of the vehicle's previous on-link row;
    * ``new_run``: the row is on a link and starts a traversal;
    * ``run``: running number of traversals up to this row.
    """
    rows = distinct_by_vehicle(positions, *more)
    here = on_link("link")
    prev = F.last(F.when(here, F.col("link")), ignorenulls=True).over(_by_vehicle(-1))
    return (
        rows.withColumn("prev_link", prev)
        .withColumn("new_run", here & (F.col("prev_link").isNull() | (F.col("prev_link") != F.col("link"))))
        .withColumn("run", F.sum(F.col("new_run").cast("int")).over(_by_vehicle(Window.currentRow)))
        .withColumn("first_t", F.min("t").over(_by_vehicle()))
        .withColumn("last_t", F.max("t").over(_by_vehicle()))
    )


def _traversals(runs: DataFrame, *more: Column) -> DataFrame:
    return (
        runs.where(on_link("link"))
        .groupBy("name", "run", "link")
        .agg(
            F.min("t").alias("entry_t"),
            F.max("t").alias("exit_t"),
            F.first("first_t").alias("first_t"),
            F.first("last_t").alias("last_t"),
            *more,
        )
        .withColumn("duration", F.col("exit_t") - F.col("entry_t") + F.lit(schemas.TIME_STEP))
    )


def link_traversals(positions: DataFrame) -> DataFrame:
    """One row per maximal run of a vehicle's consecutive on-link rows with the same link."""
    # records are counted, so rows that differ in any column stay apart
    rest = [c for c in positions.columns if c not in ("name", "t", "link")]
    records = F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("v") == 0, 1)).alias("stopped_records")
    return _traversals(vehicle_runs(positions, *rest), *records).select(
        "name", "link", "entry_t", "exit_t", "duration", "records", "stopped_records"
    )


LINK_TRAVERSALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trajectories),
r AS (SELECT * FROM d WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')),
g AS (SELECT *, CASE WHEN lag(link) OVER (PARTITION BY name ORDER BY t) IS DISTINCT FROM link
                     THEN 1 ELSE 0 END AS nr FROM r),
h AS (SELECT *, sum(nr) OVER (PARTITION BY name ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT name, any_value(link) AS link, min(t) AS entry_t, max(t) AS exit_t,
       max(t) - min(t) + 5 AS duration, count(*) AS records,
       count(*) FILTER (WHERE v = 0) AS stopped_records
FROM h GROUP BY name, run
"""


def link_travel_time_stats(positions: DataFrame) -> DataFrame:
    """Per (entry hour, link): number, mean and largest duration of complete traversals.

    A traversal is complete when its vehicle was seen both before it
    started and after it ended, so it was not cut off by the edges of the run.
    """
    trav = _traversals(vehicle_runs(positions))
    complete = trav.where((F.col("first_t") < F.col("entry_t")) & (F.col("last_t") > F.col("exit_t")))
    return complete.groupBy(F.floor(F.col("entry_t") / 3600).cast("int").alias("hour"), "link").agg(
        F.count(F.lit(1)).alias("traversals"),
        F.avg("duration").alias("avg_duration"),
        F.max("duration").alias("max_duration"),
    )


LINK_TRAVEL_TIME_STATS_SQL = f"""
WITH tr AS ({LINK_TRAVERSALS_SQL}),
 b AS (SELECT name, min(t) AS first_t, max(t) AS last_t FROM trajectories GROUP BY name)
SELECT CAST(floor(entry_t / 3600) AS INTEGER) AS hour, link, count(*) AS traversals,
       avg(duration) AS avg_duration, max(duration) AS max_duration
FROM tr JOIN b USING (name) WHERE first_t < entry_t AND last_t > exit_t GROUP BY 1, 2
"""


def complete_traversal_times(positions: DataFrame) -> DataFrame:
    """Mean duration of complete traversals per link, over all hours."""
    trav = _traversals(vehicle_runs(positions))
    complete = trav.where((F.col("first_t") < F.col("entry_t")) & (F.col("last_t") > F.col("exit_t")))
    return complete.groupBy("link").agg(F.avg("duration").alias("avg_duration"))


def _trips(runs: DataFrame) -> DataFrame:
    return runs.groupBy("name").agg(
        *[F.min_by(c, "t").alias(c) for c in ("orig", "dest", "dn")],
        F.min(F.when(on_link("link"), F.col("t"))).alias("depart_t"),
        F.min(F.when(F.col("link") == schemas.TRIP_END_MARKER, F.col("t"))).alias("arrive_t"),
        F.coalesce(F.max("run"), F.lit(0)).cast("bigint").alias("links_visited"),
    )


def trip_ends(positions: DataFrame) -> DataFrame:
    """Name, origin and destination of every vehicle, as its first row has them."""
    first = F.min(F.struct("t", "orig", "dest"))
    return positions.groupBy("name").agg(first.alias("first")).select("name", "first.orig", "first.dest")


def trip_summaries(positions: DataFrame) -> DataFrame:
    """One row per vehicle: origin, destination, platoon size, departure, arrival, links used."""
    return _trips(vehicle_runs(positions, "orig", "dest", "dn")).select(
        "name",
        "orig",
        "dest",
        "dn",
        "depart_t",
        "arrive_t",
        F.col("arrive_t").isNotNull().alias("completed"),
        "links_visited",
        (F.col("arrive_t") - F.col("depart_t")).alias("trip_time"),
    )


TRIP_SUMMARIES_SQL = f"""
WITH tr AS ({LINK_TRAVERSALS_SQL}),
 n AS (SELECT name, count(*) AS links_visited FROM tr GROUP BY name),
 p AS (SELECT name, any_value(orig) AS orig, any_value(dest) AS dest, any_value(dn) AS dn,
              min(t) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')) AS depart_t,
              min(t) FILTER (WHERE link = 'trip_end') AS arrive_t
       FROM trajectories GROUP BY name)
SELECT p.name, orig, dest, dn, depart_t, arrive_t, arrive_t IS NOT NULL AS completed,
       coalesce(links_visited, 0) AS links_visited, arrive_t - depart_t AS trip_time
FROM p LEFT JOIN n USING (name)
"""


def od_matrix_hourly(trips: DataFrame) -> DataFrame:
    """Trips per (origin, destination, departure hour) with completions and mean trip time."""
    return (
        trips.where(F.col("depart_t").isNotNull())
        .groupBy("orig", "dest", F.floor(F.col("depart_t") / 3600).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("dn").cast("bigint").alias("vehicles"),
            F.count(F.when(F.col("completed"), 1)).alias("completed"),
            F.avg(F.when(F.col("completed"), F.col("trip_time"))).alias("avg_trip_time"),
        )
    )


OD_MATRIX_HOURLY_SQL = f"""
SELECT orig, dest, CAST(floor(depart_t / 3600) AS INTEGER) AS hour, count(*) AS trips,
       CAST(sum(dn) AS BIGINT) AS vehicles, count(*) FILTER (WHERE completed) AS completed,
       avg(trip_time) FILTER (WHERE completed) AS avg_trip_time
FROM ({TRIP_SUMMARIES_SQL}) s WHERE depart_t IS NOT NULL GROUP BY 1, 2, 3
"""


def turning_movements(positions: DataFrame) -> DataFrame:
    """Movements from each link onto the next link of the same vehicle, and distinct vehicles.

    A movement is read off the row that starts a traversal: its
    ``prev_link`` is the link the vehicle came from. No second window or
    self-join is needed.
    """
    moves = vehicle_runs(positions).where(F.col("new_run") & F.col("prev_link").isNotNull())
    return moves.groupBy(F.col("prev_link").alias("from_link"), F.col("link").alias("to_link")).agg(
        F.count(F.lit(1)).alias("movements"), F.countDistinct("name").alias("vehicles")
    )


TURNING_MOVEMENTS_SQL = f"""
WITH tr AS ({LINK_TRAVERSALS_SQL}),
 m AS (SELECT name, link AS to_link, lag(link) OVER (PARTITION BY name ORDER BY entry_t) AS from_link FROM tr)
SELECT from_link, to_link, count(*) AS movements, count(DISTINCT name) AS vehicles
FROM m WHERE from_link IS NOT NULL GROUP BY 1, 2
"""


def top_routes(positions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common link sequences of completed trips, ranked by trips then route.

    Each vehicle's route is assembled from its own traversals (bounded per
    vehicle); routes are then counted with a partial aggregate, so a route
    shared by a third of all trips is combined on the map side.
    """
    runs = vehicle_runs(positions)
    starts = F.collect_list(F.when(F.col("new_run"), F.struct("run", "link")))
    routes = (
        runs.groupBy("name")
        .agg(
            F.max(F.col("link") == schemas.TRIP_END_MARKER).alias("completed"),
            F.array_join(F.transform(F.array_sort(starts), lambda s: s["link"]), ">").alias("route"),
        )
        .where(F.col("completed"))
    )
    counted = routes.groupBy("route").agg(F.count(F.lit(1)).alias("trips"))
    top = counted.orderBy(F.col("trips").desc(), F.col("route").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("route").asc()))
    return top.select(rank.alias("rank"), "route", "trips")


TOP_ROUTES_SQL = f"""
WITH tr AS ({LINK_TRAVERSALS_SQL}),
 s AS ({TRIP_SUMMARIES_SQL}),
 r AS (SELECT name, string_agg(link, '>' ORDER BY entry_t) AS route FROM tr GROUP BY name),
 c AS (SELECT coalesce(route, '') AS route, count(*) AS trips FROM s LEFT JOIN r USING (name)
       WHERE s.completed GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, route ASC) AS INTEGER) AS rank, route, trips
FROM c ORDER BY trips DESC, route ASC LIMIT 10
"""


def vehicle_latest_state(positions: DataFrame) -> DataFrame:
    """Each vehicle's row with the greatest ``t``, markers and nulls as stored."""
    last = F.max_by(F.struct("t", "link", "x", "v"), "t")
    return positions.groupBy("name").agg(last.alias("s")).select(
        "name", F.col("s.t").alias("t"), F.col("s.link").alias("link"), F.col("s.x").alias("x"), F.col("s.v").alias("v")
    )


VEHICLE_LATEST_STATE_SQL = """
SELECT name, t, link, x, v FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY t DESC) AS rn FROM trajectories) r
WHERE rn = 1
"""


def origin_waiting_queue(positions: DataFrame) -> DataFrame:
    """Distinct waiting rows per (instant, origin): records and represented vehicles."""
    waiting = positions.where(F.col("link") == schemas.WAITING_MARKER).distinct()
    return waiting.groupBy(F.col("t").alias("time"), "orig").agg(
        F.count(F.lit(1)).alias("waiting_records"), F.sum("dn").cast("bigint").alias("waiting_vehicles")
    )


ORIGIN_WAITING_QUEUE_SQL = """
SELECT t AS time, orig, count(*) AS waiting_records, CAST(sum(dn) AS BIGINT) AS waiting_vehicles
FROM (SELECT DISTINCT * FROM trajectories WHERE link = 'waiting_at_origin_node') w GROUP BY t, orig
"""


def completed_trips_per_interval(positions: DataFrame, width: float = 900.0) -> DataFrame:
    """Trips finished per interval of simulation time (default fifteen minutes)."""
    ends = (
        positions.where(F.col("link") == schemas.TRIP_END_MARKER)
        .groupBy("name")
        .agg(F.min("t").alias("arrive_t"), F.first("dn").alias("dn"))
    )
    start = (F.floor(F.col("arrive_t") / width) * width).cast("double")
    return ends.groupBy(start.alias("interval_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("dn").cast("bigint").alias("vehicles")
    )


COMPLETED_TRIPS_PER_INTERVAL_SQL = """
SELECT CAST(floor(arrive_t / 900) * 900 AS DOUBLE) AS interval_start, count(*) AS trips,
       CAST(sum(dn) AS BIGINT) AS vehicles
FROM (SELECT name, min(t) AS arrive_t, any_value(dn) AS dn FROM trajectories
      WHERE link = 'trip_end' GROUP BY name) e GROUP BY 1
"""
