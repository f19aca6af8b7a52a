"""Each query against the DuckDB SQL that states its result, over the small
scale and the odd tables (nulls, repeated rows, repeated keys)."""
import pytest

from helpers import diff, duck, rows_of_duck, rows_of_spark
from roadflow.plans import graph, history, ingest, model, responses
from roadflow.streaming import runs

CASES = {
    "decode_envelope": (ingest.decode_envelope, ingest.DECODED_RECORDS),
    "parse_observations": (ingest.parse_observations, ingest.PARSED_OBSERVATIONS),
    "filled_observations": (ingest.filled_observations, ingest.FILLED_OBSERVATIONS),
    "observation_metrics": (ingest.observation_metrics, ingest.OBSERVATION_METRICS),
    "feature_observations": (ingest.feature_observations, ingest.FEATURE_OBSERVATIONS),
    "window_features_batch": (ingest.window_features_batch, ingest.WINDOW_FEATURES),
    "feature_job": (runs.feature_job, runs.CLOSED_WINDOW_FEATURES),
    "window_conditions": (model.window_conditions, model.WINDOW_CONDITIONS),
    "training_set": (model.training_set, model.TRAINING_SET),
    "congestion_episodes": (history.congestion_episodes, history.CONGESTION_EPISODES),
    "congestion_vs_usual": (history.congestion_vs_usual, history.CONGESTION_VS_USUAL),
    "congestion_spread": (history.congestion_spread, history.CONGESTION_SPREAD),
    "travel_time_reliability": (history.travel_time_reliability, history.TRAVEL_TIME_RELIABILITY),
    "rejected_readings": (ingest.rejected_readings, ingest.REJECTED_READINGS),
    "parse_geometry_observations": (graph.parse_geometry_observations, graph.PARSED_GEOMETRY),
    "graph_snapshots": (graph.graph_snapshots, graph.GRAPH_SNAPSHOTS),
    "limit_snapshots": (graph.limit_snapshots, graph.SNAPSHOT_SAMPLE),
    "snapshot_summary": (graph.snapshot_summary, graph.SNAPSHOT_SUMMARY),
    "explode_polyline": (graph.explode_polyline, graph.POLYLINE_POINTS),
    "graph_size": (graph.graph_size, graph.GRAPH_SIZE),
    "normalize_responses": (responses.normalize_responses, responses.NORMALIZED_RESPONSES),
    "normalize_geometry_responses": (responses.normalize_geometry_responses,
                                     responses.NORMALIZED_GEOMETRY_RESPONSES),
    "responses_to_features": (responses.responses_to_features, responses.RESPONSE_WINDOW_FEATURES),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    fn, sql = CASES[name]
    df = fn(spark, tables)
    a = rows_of_spark(df, df.columns)
    b = rows_of_duck(duck(tables), sql, df.columns)
    assert a == b, diff(a, b)


def test_preview_is_first_rows_in_order(spark, data_root):
    tables = f"{data_root}/odd"
    rows = model.inspect_features(spark, tables).collect()
    keys = [(r.point, r.window_start) for r in rows]
    assert len(rows) == 20 and keys == sorted(keys)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_graph_keys_match_sql(spark, data_root, scale):
    """Vertex keys and edges against SQL over coordinate text (ids are Spark
    hashes, so they are checked through the keys)."""
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    pts = f"({graph.POLYLINE_POINTS})"
    vkeys = {r[0] for r in con.sql(
        f"SELECT DISTINCT concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)) FROM {pts} p"
    ).fetchall()}
    assert {r.vertexKey for r in graph.graph_vertices(spark, tables).collect()} == vkeys
    edge_sql = f"""
      WITH p AS (SELECT *, concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)) AS k FROM {pts} x)
      SELECT DISTINCT a.k, b.k, a.point,
             CASE WHEN a.freeFlowSpeed > 0 THEN a.currentSpeed / a.freeFlowSpeed ELSE 0.0 END,
             a.currentTravelTime - a.freeFlowTravelTime
      FROM p a JOIN p b ON a.point = b.point AND b.idx = a.idx + 1"""
    cols = ["srcKey", "dstKey", "point", "congestionRatio", "delaySeconds"]
    got = rows_of_spark(graph.graph_edges(spark, tables), cols)
    want = {tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r)
            for r in con.sql(edge_sql).fetchall()}
    assert set(got) == want and sum(got.values()) == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_response_edges_match_sql(spark, data_root, scale):
    """Edges built straight from the poll log against SQL over coordinate text:
    one snapshot per distinct reading (lowest poll_id), consecutive positions
    across all snapshots of a point."""
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    edge_sql = f"""
      WITH n AS ({responses.NORMALIZED_GEOMETRY_RESPONSES}),
      s AS (
        SELECT *, row_number() OVER (
            PARTITION BY point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime
            ORDER BY poll_id) AS rn
        FROM n WHERE len(coordinates) >= 2),
      e AS (
        SELECT point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime,
               generate_subscripts(coordinates, 1) - 1 AS idx, unnest(coordinates) AS c
        FROM s WHERE rn = 1),
      p AS (SELECT *, concat_ws(',', CAST(c.latitude AS VARCHAR), CAST(c.longitude AS VARCHAR)) AS k FROM e)
      SELECT DISTINCT a.k, b.k, a.point,
             CASE WHEN a.freeFlowSpeed > 0 THEN a.currentSpeed / a.freeFlowSpeed ELSE 0.0 END,
             a.currentTravelTime - a.freeFlowTravelTime
      FROM p a JOIN p b ON a.point = b.point AND b.idx = a.idx + 1"""
    cols = ["srcKey", "dstKey", "point", "congestionRatio", "delaySeconds"]
    got = rows_of_spark(responses.responses_to_graph_edges(spark, tables), cols)
    want = {tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r)
            for r in con.sql(edge_sql).fetchall()}
    assert set(got) == want and sum(got.values()) == len(want)
