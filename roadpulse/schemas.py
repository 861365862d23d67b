"""Declared schemas. Tables are always read with these, never inferred."""

from pyspark.sql import types as T

# One vehicle (platoon) position: the nine fields of a trajectory row and of
# a topic message.
POSITION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)
POSITION_COLUMNS = [f.name for f in POSITION.fields]

# A topic message as a Kafka-compatible source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Per-instant link statistic.
LINK_STAT = T.StructType(
    [
        T.StructField("time", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
    ]
)

# Stored revision log of link statistics written by streaming runs.
STATS_LOG = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
    ]
)

# The road network: one row per directed link.
ROAD_LINK = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)

# Link values that mark a vehicle that is not on a road link.
WAITING_MARKER = "waiting_at_origin_node"
TRIP_END_MARKER = "trip_end"
MARKERS = (WAITING_MARKER, TRIP_END_MARKER)

# Simulation time step of the trajectory export, in seconds.
TIME_STEP = 5.0
