"""Batch plans over the stored geometry topic (``graph_messages``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import graph, messages, travel
from roadflow.session import ensure_checkpoint_dir
from roadflow.sources.messages import read_messages, records_between, table_path

GEOMETRY_TOPIC = "graph_messages"


def parse_geometry_observations(spark: SparkSession, tables_dir: str, since=None,
                                until=None) -> DataFrame:
    """Every geometry record parsed into observation fields plus its polyline;
    ``since`` / ``until`` optionally bound the record time to ``[since, until)``
    at the scan (pass the result to :func:`run_graph_job` for a graph of one
    period)."""
    records = records_between(read_messages(spark, table_path(tables_dir, GEOMETRY_TOPIC)), since, until)
    return messages.parse_geometry_observations(messages.decode_envelope(records))


def travel_times(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """The fastest way from one junction to every other that it can reach, over each
    road segment's latest travel time."""
    return travel.travel_times(travel.travel_links(timed_geometry(spark, tables_dir)), start)


def timed_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed geometry records with their record time."""
    decoded = messages.decode_envelope(read_messages(spark, table_path(tables_dir, GEOMETRY_TOPIC)))
    return messages.parse_geometry_observations(decoded, keep=("partition", "offset", "timestamp"))


def graph_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_snapshots(parse_geometry_observations(spark, tables_dir))


def limit_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.limit_snapshots(graph_snapshots(spark, tables_dir), 5)


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.snapshot_summary(graph_snapshots(spark, tables_dir))


def explode_polyline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.explode_polyline(graph_snapshots(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_vertices(explode_polyline(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_edges(explode_polyline(spark, tables_dir))


def snapshot_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.snapshot_edges(graph_snapshots(spark, tables_dir))


def _graph(spark: SparkSession, tables_dir: str) -> graph.RoadGraph:
    """Vertices and edges over snapshots checkpointed once to the shared
    folder: both are built from the same snapshot rows, so the topic is
    parsed and deduplicated once rather than once per branch."""
    ensure_checkpoint_dir(spark)
    return graph.build_graph(graph_snapshots(spark, tables_dir).checkpoint(eager=True))


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return graph.graph_size(g.vertices, g.edges)


def vertex_ids_hash32(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_ids_hash32(graph_vertices(spark, tables_dir))


def graph_size_hash32(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return graph.graph_size_hash32(g.vertices, g.edges)


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_degrees(graph_edges(spark, tables_dir))


def top_connected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_connected_points(vertex_degrees(spark, tables_dir))


def top_connected_points_hash32(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_connected_points_hash32(graph_edges(spark, tables_dir))


def bottlenecks_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.bottlenecks_by_ratio(graph_edges(spark, tables_dir))


def bottlenecks_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.bottlenecks_by_delay(graph_edges(spark, tables_dir))


@dataclass
class GraphReport:
    """Everything the graph job reports."""
    snapshot_summary: DataFrame
    edge_sample: DataFrame
    size: DataFrame
    rankings: DataFrame


def run_graph_job(spark: SparkSession, geometry_observations: DataFrame,
                  snapshot_cap: int | None = None, k: int = 10) -> GraphReport:
    """Build the road multigraph once and derive every report from it.

    Snapshots, vertices and edges are checkpointed to the shared checkpoint
    folder, so the size, sample and three rankings reuse one computation and
    survive executor loss without recomputing the parse and join.
    ``snapshot_cap`` reproduces a capped test run on the first snapshots by
    (partition, offset); by default every snapshot is used.
    """
    ensure_checkpoint_dir(spark)
    snapshots = graph.limit_snapshots(graph.graph_snapshots(geometry_observations), snapshot_cap)
    snapshots = snapshots.checkpoint(eager=True)
    g = graph.build_graph(snapshots)
    g = graph.RoadGraph(g.vertices.checkpoint(eager=True), g.edges.checkpoint(eager=True))
    return GraphReport(
        snapshot_summary=graph.snapshot_summary(snapshots),
        edge_sample=g.edges.orderBy("point", "srcKey", "dstKey").limit(10),
        size=graph.graph_size(g.vertices, g.edges),
        rankings=graph.rankings(g, k),
    )


def graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph job over the whole geometry topic: the three rankings."""
    return run_graph_job(spark, parse_geometry_observations(spark, tables_dir)).rankings


def graph_job_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph job on the five-snapshot test sample."""
    return run_graph_job(spark, parse_geometry_observations(spark, tables_dir), snapshot_cap=5).rankings


# ---- SQL statements of the results (DuckDB, tables as views), for tests ----

PARSED_GEOMETRY = """
WITH d AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS j
  FROM graph_messages)
SELECT
  CASE WHEN json_type(j, '$.point') = 'VARCHAR' THEN json_extract_string(j, '$.point') END AS point,
  CASE WHEN json_type(j, '$.currentSpeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.currentSpeed') AS DOUBLE) END AS currentSpeed,
  CASE WHEN json_type(j, '$.freeFlowSpeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.freeFlowSpeed') AS DOUBLE) END AS freeFlowSpeed,
  CASE WHEN json_type(j, '$.currentTravelTime') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.currentTravelTime') AS INTEGER) END AS currentTravelTime,
  CASE WHEN json_type(j, '$.freeFlowTravelTime') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.freeFlowTravelTime') AS INTEGER) END AS freeFlowTravelTime,
  CASE WHEN json_type(j, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.confidence') AS DOUBLE) END AS confidence,
  CASE WHEN json_type(j, '$.roadClosure') = 'BOOLEAN'
       THEN CAST(json_extract(j, '$.roadClosure') AS BOOLEAN) END AS roadClosure,
  CASE WHEN json_type(j, '$.frc') = 'VARCHAR' THEN json_extract_string(j, '$.frc') END AS frc,
  CASE WHEN json_type(j, '$.coordinates') = 'ARRAY' THEN
    list_transform(CAST(json_extract(j, '$.coordinates') AS JSON[]), lambda e: {
      'latitude': CASE WHEN json_type(e, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                       THEN CAST(json_extract(e, '$.latitude') AS DOUBLE) END,
      'longitude': CASE WHEN json_type(e, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                        THEN CAST(json_extract(e, '$.longitude') AS DOUBLE) END})
  END AS coordinates,
  "partition", "offset"
FROM d
"""

GRAPH_SNAPSHOTS = f"""
WITH p AS ({PARSED_GEOMETRY}),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime
      ORDER BY "partition", "offset") AS rn
  FROM p WHERE coordinates IS NOT NULL AND len(coordinates) >= 2)
SELECT point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime, confidence,
       roadClosure, frc, coordinates, "partition", "offset"
FROM r WHERE rn = 1
"""

SNAPSHOT_SAMPLE = f"""
SELECT * FROM ({GRAPH_SNAPSHOTS}) s ORDER BY "partition", "offset" LIMIT 5
"""

SNAPSHOT_SUMMARY = f"""
SELECT point, currentSpeed, freeFlowSpeed, CAST(len(coordinates) AS INTEGER) AS num_coordinates,
       "partition", "offset"
FROM ({GRAPH_SNAPSHOTS}) s
"""

POLYLINE_POINTS = f"""
WITH s AS ({GRAPH_SNAPSHOTS}),
e AS (
  SELECT point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime,
         "partition", "offset",
         CAST(generate_subscripts(coordinates, 1) - 1 AS INTEGER) AS idx,
         unnest(coordinates) AS c
  FROM s)
SELECT point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime, "partition", "offset",
       idx, c.latitude AS latitude, c.longitude AS longitude
FROM e
"""

# A vertex key is its coordinate's text with null parts left out, so the list
# of non-null parts identifies the same keys without formatting doubles.
GRAPH_SIZE = f"""
WITH p AS ({POLYLINE_POINTS}),
k AS (SELECT *, list_filter([latitude, longitude], lambda x: x IS NOT NULL) AS vkey FROM p),
v AS (SELECT count(*) AS n FROM (SELECT DISTINCT latitude, longitude FROM p) d),
e AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT a.vkey AS src, b.vkey AS dst, a.point,
           CASE WHEN a.freeFlowSpeed > 0 THEN a.currentSpeed / a.freeFlowSpeed ELSE 0.0 END AS ratio,
           a.currentTravelTime - a.freeFlowTravelTime AS delay
    FROM k a JOIN k b ON a.point = b.point AND b.idx = a.idx + 1) d)
SELECT CAST(v.n AS BIGINT) AS num_vertices, CAST(e.n AS BIGINT) AS num_edges FROM v, e
"""
