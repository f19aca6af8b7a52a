"""Reports that set windows of traffic against each other and against the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import cleaning, history, spread
from roadflow.operators.travel import latest_segments
from roadflow.plans import graph, ingest, model


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of congested windows in the feature table."""
    return history.congestion_episodes(model.stored_features(spark, tables_dir))


def congestion_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the traffic topic against the feature table's history at the same hour."""
    usual = history.usual_congestion(model.stored_features(spark, tables_dir))
    return history.congestion_vs_usual(ingest.window_features_batch(spark, tables_dir), usual)


def congestion_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often congestion on a road reaches the road behind it ten minutes later."""
    roads = latest_segments(graph.timed_geometry(spark, tables_dir))
    return spread.congestion_spread(ingest.window_features_batch(spark, tables_dir), roads)


def travel_time_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel times against free flow by location, by road class and overall."""
    readings = cleaning.feature_observations(ingest.filled_observations(spark, tables_dir), keep=("partition", "offset"))
    return history.travel_time_reliability(readings)


# ---- SQL statements of the results (DuckDB, tables as views), for tests ----

CONGESTION_EPISODES = f"""
WITH congested AS (
  SELECT DISTINCT w.point, w.window_start, w.traffic_condition,
         CASE WHEN isfinite(f.avg_congestion_10min) OR isinf(f.avg_congestion_10min) THEN f.avg_congestion_10min END AS ratio,
         CASE WHEN isfinite(f.avg_delay_10min) OR isinf(f.avg_delay_10min) THEN f.avg_delay_10min END AS delay
  FROM ({model.WINDOW_CONDITIONS}) w JOIN traffic_features f USING (point, window_start)
  WHERE w.traffic_condition IN ('CLOSED', 'STAND_STILL', 'HEAVY')),
runs AS (
  SELECT *, window_start - INTERVAL 10 MINUTE * row_number() OVER (PARTITION BY point ORDER BY window_start) AS run
  FROM congested)
SELECT point, min(window_start) AS episode_start, max(window_start) + INTERVAL 10 MINUTE AS episode_end,
       count(*) AS windows, min(ratio) AS lowest_congestion, max(delay) AS highest_delay_seconds,
       bool_or(traffic_condition = 'CLOSED') AS had_closure
FROM runs GROUP BY point, run
"""

CONGESTION_VS_USUAL = f"""
WITH past AS (
  SELECT DISTINCT point, window_start, avg_congestion_10min AS ratio FROM traffic_features
  WHERE isfinite(avg_congestion_10min) OR isinf(avg_congestion_10min)),
usual AS (
  SELECT point, date_part('hour', window_start) AS hour, avg(ratio) AS usual_congestion, count(*) AS usual_windows
  FROM past GROUP BY ALL)
SELECT w.point, w.window_start, w.avg_congestion_10min, u.usual_congestion,
       coalesce(u.usual_windows, 0) AS usual_windows,
       w.avg_congestion_10min / nullif(u.usual_congestion, 0) AS relative_congestion
FROM ({ingest.WINDOW_FEATURES}) w
LEFT JOIN usual u ON u.point = w.point AND u.hour = date_part('hour', w.window_start)
"""

CONGESTION_SPREAD = f"""
WITH g AS (
  SELECT p.*, m."timestamp" FROM ({graph.PARSED_GEOMETRY}) p
  JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM graph_messages) m USING ("partition", "offset")),
usable AS (
  SELECT trim(point, ' ') AS point, coordinates[1] AS a, coordinates[-1] AS b, "timestamp", "partition", "offset"
  FROM g WHERE point IS NOT NULL AND len(coordinates) >= 2 AND currentTravelTime > 0
    AND coordinates[1].latitude IS NOT NULL AND coordinates[1].longitude IS NOT NULL
    AND coordinates[-1].latitude IS NOT NULL AND coordinates[-1].longitude IS NOT NULL),
roads AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY point ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
w AS (
  SELECT point, window_start, road_closure_flag = 1 OR round(avg_congestion_10min, 9) < 0.75 AS congested
  FROM ({ingest.WINDOW_FEATURES}) f),
n AS (
  SELECT x.point AS behind_point, y.point AS ahead_point, ahead.congested AS jam, later.congested AS reached
  FROM roads x JOIN roads y ON x.b = y.a AND x.point <> y.point
  JOIN w now ON now.point = x.point AND NOT now.congested
  JOIN w later ON later.point = x.point AND later.window_start = now.window_start + INTERVAL 10 MINUTE
  JOIN w ahead ON ahead.point = y.point AND ahead.window_start = now.window_start)
SELECT behind_point, ahead_point, count(*) FILTER (jam) AS ahead_congested, count(*) FILTER (jam AND reached) AS spread,
       count(*) FILTER (jam AND reached) / nullif(count(*) FILTER (jam), 0) AS spread_rate,
       count(*) FILTER (NOT jam) AS ahead_free, count(*) FILTER (NOT jam AND reached) AS started,
       count(*) FILTER (NOT jam AND reached) / nullif(count(*) FILTER (NOT jam), 0) AS usual_rate
FROM n GROUP BY ALL
"""

TRAVEL_TIME_RELIABILITY = f"""
WITH f AS (SELECT DISTINCT ON ("partition", "offset") * FROM ({ingest.FILLED_OBSERVATIONS}) x),
r AS (
  SELECT point, frc, currentTravelTime / freeFlowTravelTime AS i FROM f
  WHERE freeFlowSpeed > 0 AND freeFlowTravelTime > 0 AND confidence BETWEEN 0 AND 1
    AND currentTravelTime > 0 AND NOT roadClosure),
l AS (
  SELECT 'location' AS level, point AS name, i FROM r UNION ALL
  SELECT 'class', frc, i FROM r UNION ALL SELECT 'all', 'all', i FROM r),
o AS (
  SELECT *, row_number() OVER (PARTITION BY level, name ORDER BY i) AS place,
         count(*) OVER (PARTITION BY level, name) AS readings FROM l)
SELECT level, name, count(*) AS readings, avg(i) AS mean_index,
       min(i) FILTER (100 * place >= 95 * readings) AS planning_index,
       min(i) FILTER (100 * place >= 95 * readings) / avg(i) AS buffer_ratio
FROM o GROUP BY level, name
"""
