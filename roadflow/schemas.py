"""Schemas of the traffic topic, the geometry topic and the feature table."""

from pyspark.sql import types as T

# Record envelope of a message-log topic (the Kafka source's columns).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Names of the eight observation fields, in payload order.
OBSERVATION_FIELDS = [
    "point", "currentSpeed", "freeFlowSpeed", "currentTravelTime",
    "freeFlowTravelTime", "confidence", "roadClosure", "frc",
]

# Payload of one traffic-topic message: one reading of one location.
OBSERVATION = T.StructType([
    T.StructField("point", T.StringType()),
    T.StructField("currentSpeed", T.DoubleType()),
    T.StructField("freeFlowSpeed", T.DoubleType()),
    T.StructField("currentTravelTime", T.IntegerType()),
    T.StructField("freeFlowTravelTime", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("roadClosure", T.BooleanType()),
    T.StructField("frc", T.StringType()),
])

COORDINATE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

POLYLINE = T.ArrayType(COORDINATE)

# Payload of one geometry-topic message: an observation plus its polyline.
GEOMETRY_OBSERVATION = T.StructType(
    OBSERVATION.fields + [T.StructField("coordinates", POLYLINE)])

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp"]

# The ten columns of the window feature table, in stored order.
FEATURE_COLUMNS = [
    "point", "window_start", "window_end", "avg_speed_10min", "avg_delay_10min",
    "avg_congestion_10min", "max_speed_10min", "min_speed_10min",
    "traffic_events_10min", "road_closure_flag",
]

FEATURES = T.StructType([
    T.StructField("point", T.StringType(), False),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_speed_10min", T.DoubleType()),
    T.StructField("avg_delay_10min", T.DoubleType()),
    T.StructField("avg_congestion_10min", T.DoubleType()),
    T.StructField("max_speed_10min", T.DoubleType()),
    T.StructField("min_speed_10min", T.DoubleType()),
    T.StructField("traffic_events_10min", T.LongType(), False),
    T.StructField("road_closure_flag", T.IntegerType()),
])

# Raw flow-API poll log.
RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("point", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Model inputs, in vector order; road_closure_flag is deliberately not one.
MODEL_INPUTS = [
    "avg_speed_10min", "avg_congestion_10min", "max_speed_10min",
    "min_speed_10min", "traffic_events_10min",
]
MODEL_LABEL = "avg_delay_10min"
