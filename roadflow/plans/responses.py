"""Plans over the raw flow-API poll log (``flow_responses``): normalization,
the two producers, and combined jobs that go straight from polls to window
features or graph edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import cleaning, graph, messages, responses, windows
from roadflow.session import fresh_dir
from roadflow.sources.messages import KafkaTopic, table_path, write_messages
from roadflow.sources.responses import read_responses

POLL_LOG = "flow_responses"


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, table_path(tables_dir, POLL_LOG))


def normalize_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.normalize_responses(_polls(spark, tables_dir))


def normalize_geometry_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.normalize_geometry_responses(_polls(spark, tables_dir))


def publish(messages_df: DataFrame, sink) -> None:
    """Write producer output to a Kafka topic or an offline Parquet folder."""
    write_messages(messages_df, sink)


def _published(spark: SparkSession, messages_df: DataFrame, sink, name: str) -> DataFrame:
    """Publishes to ``sink``, by default a new folder, and returns what a folder then holds
    (a live topic's messages are returned as they were sent)."""
    sink = sink or fresh_dir(spark, name)
    publish(messages_df, sink)
    return messages_df if isinstance(sink, KafkaTopic) else spark.read.parquet(sink).select(*messages_df.columns)


def traffic_producer(spark: SparkSession, tables_dir: str, sink=None) -> DataFrame:
    """Publish successful polls as keyed traffic-topic messages (poll_id, key, value)."""
    sent = messages.encode_messages(normalize_responses(spark, tables_dir), keep=["poll_id"])
    return _published(spark, sent, sink, "traffic-topic")


def timed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic-topic messages with the time of the poll as record time."""
    normalized = responses.normalize_responses(_polls(spark, tables_dir), keep=["polled_at"])
    return messages.encode_messages(normalized, keep=["polled_at"]).withColumnRenamed("polled_at", "timestamp")


def graph_producer(spark: SparkSession, tables_dir: str, sink=None) -> DataFrame:
    """Publish successful polls as keyed geometry-topic messages: observation plus polyline."""
    sent = messages.encode_messages(normalize_geometry_responses(spark, tables_dir),
                                    with_coordinates=True, keep=["poll_id"])
    return _published(spark, sent, sink, "geometry-topic")


def responses_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window features straight from the poll log, keyed by poll time: the
    feature path's normalization, validity filter and aggregates applied to
    normalized successful polls (retries stay separate readings)."""
    normalized = responses.normalize_responses(_polls(spark, tables_dir), keep=["polled_at"])
    per_reading = cleaning.feature_observations(
        cleaning.fill_observations(normalized), time_col="polled_at")
    return windows.window_features(per_reading)


def responses_to_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph edges straight from successful polls and their polylines: one
    snapshot per distinct reading (lowest poll_id kept), then the same vertex
    keys and cross-snapshot edges as the geometry-topic graph."""
    polls = normalize_geometry_responses(spark, tables_dir)
    snapshots = graph.dedupe_snapshots(graph.usable_polylines(polls), order_by=("poll_id",))
    points = snapshots.select(
        *graph.READING_KEYS, F.posexplode("coordinates").alias("idx", "coord")).select(
        *graph.READING_KEYS, "idx", F.col("coord.latitude").alias("latitude"),
        F.col("coord.longitude").alias("longitude"))
    return graph.graph_edges(points)


# ---- SQL statements of the results (DuckDB, tables as views), for tests ----

NORMALIZED_RESPONSES = """
WITH ok AS (
  SELECT poll_id, point, polled_at, CAST(body AS JSON) AS j
  FROM flow_responses WHERE status = 200 AND json_valid(body)),
s AS (
  SELECT poll_id, point, polled_at,
         CASE WHEN json_type(j, '$.flowSegmentData') = 'OBJECT'
              THEN json_extract(j, '$.flowSegmentData') END AS f
  FROM ok)
SELECT poll_id, point,
  coalesce(CASE WHEN json_type(f, '$.currentSpeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(f, '$.currentSpeed') AS DOUBLE) END, 0.0) AS currentSpeed,
  coalesce(CASE WHEN json_type(f, '$.freeFlowSpeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(f, '$.freeFlowSpeed') AS DOUBLE) END, 0.0) AS freeFlowSpeed,
  coalesce(CASE WHEN json_type(f, '$.currentTravelTime') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(f, '$.currentTravelTime') AS INTEGER) END, 0) AS currentTravelTime,
  coalesce(CASE WHEN json_type(f, '$.freeFlowTravelTime') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(f, '$.freeFlowTravelTime') AS INTEGER) END, 0) AS freeFlowTravelTime,
  coalesce(CASE WHEN json_type(f, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(f, '$.confidence') AS DOUBLE) END, 0.0) AS confidence,
  coalesce(CASE WHEN json_type(f, '$.roadClosure') = 'BOOLEAN'
                THEN CAST(json_extract(f, '$.roadClosure') AS BOOLEAN) END, false) AS roadClosure,
  coalesce(CASE WHEN json_type(f, '$.frc') = 'VARCHAR'
                THEN json_extract_string(f, '$.frc') END, 'UNKNOWN') AS frc
FROM s
"""

NORMALIZED_GEOMETRY_RESPONSES = f"""
WITH n AS ({NORMALIZED_RESPONSES}),
g AS (
  SELECT poll_id, json_extract(f, '$.coordinates.coordinate') AS c
  FROM (SELECT poll_id, CASE WHEN json_type(CAST(body AS JSON), '$.flowSegmentData') = 'OBJECT'
                             THEN json_extract(CAST(body AS JSON), '$.flowSegmentData') END AS f
        FROM flow_responses WHERE status = 200 AND json_valid(body)) x)
SELECT n.*,
  CASE WHEN json_type(g.c) = 'ARRAY' THEN
    list_transform(CAST(g.c AS JSON[]), lambda e: {{
      'latitude': CASE WHEN json_type(e, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                       THEN CAST(json_extract(e, '$.latitude') AS DOUBLE) END,
      'longitude': CASE WHEN json_type(e, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                        THEN CAST(json_extract(e, '$.longitude') AS DOUBLE) END}})
  ELSE CAST([] AS STRUCT(latitude DOUBLE, longitude DOUBLE)[]) END AS coordinates
FROM n JOIN g USING (poll_id)
"""

RESPONSE_WINDOW_FEATURES = f"""
WITH n AS (
  SELECT r.*, o.polled_at FROM ({NORMALIZED_RESPONSES}) r JOIN flow_responses o USING (poll_id)),
v AS (
  SELECT trim(point, ' ') AS point, currentSpeed, roadClosure,
         currentSpeed / freeFlowSpeed AS congestion_ratio,
         CAST(currentTravelTime - freeFlowTravelTime AS INTEGER) AS delay_seconds,
         to_timestamp((epoch_us(polled_at) // 600000000) * 600) AS window_start
  FROM n
  WHERE freeFlowSpeed > 0 AND freeFlowTravelTime > 0 AND confidence BETWEEN 0 AND 1)
SELECT point, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       avg(currentSpeed) AS avg_speed_10min, avg(delay_seconds) AS avg_delay_10min,
       avg(congestion_ratio) AS avg_congestion_10min, max(currentSpeed) AS max_speed_10min,
       min(currentSpeed) AS min_speed_10min, count(*) AS traffic_events_10min,
       max(CAST(roadClosure AS INTEGER)) AS road_closure_flag
FROM v GROUP BY point, window_start
"""
