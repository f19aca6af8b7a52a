"""The road graph on a small made-up network: R1 seen twice identically and
once slower, R2 crossing R1 at B, R3 with zero free-flow speed, R4 with a
single point and R5 without a polyline."""
import json

import pytest
from pyspark.sql import functions as F

from roadflow.operators import graph, messages
from roadflow.schemas import ENVELOPE

C = {"A": (42.001, -83.001), "B": (42.002, -83.001), "C": (42.003, -83.001), "D": (42.002, -83.0),
     "E": (42.002, -83.002), "F": (42.002, -83.003), "G": (42.005, -83.005)}
SNAPSHOTS = [
    ("R1", 30, 60, 120, 60, "ABC"),
    ("R1", 30, 60, 120, 60, "ABC"),
    ("R1", 15, 60, 240, 60, "ABC"),
    ("R2", 45, 50, 100, 90, "DBE"),
    ("R3", 10, 0, 50, 20, "EF"),
    ("R4", 20, 40, 80, 40, "G"),
    ("R5", 20, 40, 80, 40, None),
]


def key(letter):
    lat, lon = C[letter]
    return f"{lat},{lon}"


@pytest.fixture(scope="module")
def observations(spark):
    rows = []
    for i, (p, cs, ffs, ctt, fft, line) in enumerate(SNAPSHOTS):
        payload = {"point": p, "currentSpeed": float(cs), "freeFlowSpeed": float(ffs), "currentTravelTime": ctt,
                   "freeFlowTravelTime": fft, "confidence": 1.0, "roadClosure": False, "frc": "FRC2",
                   "coordinates": None if line is None else
                   [{"latitude": C[x][0], "longitude": C[x][1]} for x in line]}
        rows.append((p.encode(), json.dumps(payload).encode(), "traffic_graph_events", 0, i, None))
    df = spark.createDataFrame(rows, ENVELOPE)
    return messages.parse_geometry_observations(messages.decode_envelope(df))


@pytest.fixture(scope="module")
def road(observations):
    return graph.build_graph(graph.graph_snapshots(observations))


def test_snapshots_dedupe_keeps_lowest_offset(observations):
    snaps = graph.graph_snapshots(observations).collect()
    assert sorted((s.point, s.offset) for s in snaps) == [("R1", 0), ("R1", 2), ("R2", 3), ("R3", 4)]


def test_vertices_and_edges(road):
    assert road.vertices.count() == 6
    edges = {(e.srcKey, e.dstKey, e.congestionRatio, e.delaySeconds) for e in road.edges.collect()}
    assert edges == {
        (key("E"), key("F"), 0.0, 30),
        (key("A"), key("B"), 0.25, 180), (key("B"), key("C"), 0.25, 180),
        (key("A"), key("B"), 0.5, 60), (key("B"), key("C"), 0.5, 60),
        (key("D"), key("B"), 0.9, 10), (key("B"), key("E"), 0.9, 10),
    }
    assert road.edges.count() == 7
    ids = {r.vertexKey: r.vertexId for r in road.vertices.collect()}
    for e in road.edges.collect():
        assert ids[e.srcKey] == e.srcId and ids[e.dstKey] == e.dstId


def test_degrees(road):
    deg = {r.vertexKey: r.degree for r in graph.vertex_degrees(road.edges).collect()}
    assert deg == {key("B"): 6, key("A"): 2, key("C"): 2, key("E"): 2, key("D"): 1, key("F"): 1}
    assert sum(deg.values()) == 2 * road.edges.count()


def test_size_and_rankings(road):
    size = graph.graph_size(road.vertices, road.edges).first()
    assert (size.num_vertices, size.num_edges) == (6, 7)
    top = graph.top_connected_points(graph.vertex_degrees(road.edges), 3).collect()
    assert [r.vertexKey for r in top] == [key("B"), key("A"), key("E")]
    ratio = graph.bottlenecks_by_ratio(road.edges, 3).collect()
    assert [(r.point, r.congestionRatio) for r in ratio] == [("R3", 0.0), ("R1", 0.25), ("R1", 0.25)]
    delay = graph.bottlenecks_by_delay(road.edges, 2).collect()
    assert [(r.srcKey, r.delaySeconds) for r in delay] == [(key("A"), 180), (key("B"), 180)]
    ranks = graph.rankings(road, 10).collect()
    assert {r.ranking for r in ranks} == {"connected", "ratio", "delay"}
    assert [r.rank for r in ranks if r.ranking == "ratio"] == list(range(1, 8))


def test_snapshot_edges_agree_when_one_polyline_per_point(observations, road):
    snaps = graph.graph_snapshots(observations)
    own = {tuple(r) for r in graph.snapshot_edges(snaps).collect()}
    assert own == {tuple(r) for r in road.edges.collect()}


def test_cross_snapshot_pairing(spark):
    # Two snapshots of one point whose second positions differ: pairing across
    # snapshots links position 0 of each with position 1 of both.
    df = spark.createDataFrame(
        [("P", 10.0, 20.0, 5, 3, 0, 0, 0.0, 1.0), ("P", 10.0, 20.0, 5, 3, 0, 0, 1.0, 1.0),
         ("P", 20.0, 20.0, 4, 3, 0, 1, 0.0, 1.0), ("P", 20.0, 20.0, 4, 3, 0, 1, 2.0, 2.0)],
        "point string, currentSpeed double, freeFlowSpeed double, currentTravelTime int, "
        "freeFlowTravelTime int, partition int, offset long, latitude double, longitude double")
    from pyspark.sql.window import Window
    pts = df.withColumn("idx", F.row_number().over(Window.partitionBy("offset").orderBy("latitude")) - 1)
    edges = {(r.srcKey, r.dstKey, r.congestionRatio) for r in graph.graph_edges(pts).collect()}
    assert edges == {("0.0,1.0", "1.0,1.0", 0.5), ("0.0,1.0", "2.0,2.0", 0.5),
                     ("0.0,1.0", "1.0,1.0", 1.0), ("0.0,1.0", "2.0,2.0", 1.0)}


def test_hash32_counts_never_exceed_64bit_counts(road):
    s64 = graph.graph_size(road.vertices, road.edges).first()
    s32 = graph.graph_size_hash32(road.vertices, road.edges).first()
    assert s32.num_vertices <= s64.num_vertices and s32.num_edges <= s64.num_edges
    top32 = graph.top_connected_points_hash32(road.edges, 10).collect()
    assert top32[0].degree == 6


def test_plan_shapes(road):
    plan = road.edges._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    top = graph.top_connected_points(graph.vertex_degrees(road.edges))
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_graph_job_rankings_are_the_three_top_lists(spark, data_root):
    from roadflow.plans import graph as plans
    tables = f"{data_root}/odd"
    report = plans.graph_job(spark, tables).collect()
    parts = {
        "connected": (plans.top_connected_points(spark, tables), ["vertexId", "vertexKey", "degree"]),
        "ratio": (plans.bottlenecks_by_ratio(spark, tables), None),
        "delay": (plans.bottlenecks_by_delay(spark, tables), None),
    }
    for name, (df, cols) in parts.items():
        cols = cols or df.columns
        mine = sorted((r["rank"], *[r[c] for c in cols]) for r in report if r.ranking == name)
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1))
        assert [m[1:] for m in mine] == [tuple(r[c] for c in cols) for r in df.collect()]


def test_hash32_reports_match_brute_force(spark, data_root):
    from collections import Counter

    from helpers import murmur3_bytewise_tail
    from roadflow.plans import graph as plans

    def id32(k):
        h = murmur3_bytewise_tail(k.encode("utf-8"))
        return h if h == -2147483648 else abs(h)

    tables = f"{data_root}/sf0.001"
    keys = [r.vertexKey for r in plans.graph_vertices(spark, tables).collect()]
    edges32 = {(id32(r.srcKey), id32(r.dstKey), r.point, r.congestionRatio, r.delaySeconds)
               for r in plans.graph_edges(spark, tables).collect()}
    size = plans.graph_size_hash32(spark, tables).first()
    assert (size.num_vertices, size.num_edges) == (len({id32(k) for k in keys}), len(edges32))
    degree = Counter()
    for s, d, *_ in edges32:
        degree[s] += 1
        degree[d] += 1
    want = sorted(degree.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.vertexId32, r.degree) for r in plans.top_connected_points_hash32(spark, tables).collect()]
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rankings_match_brute_force(spark, data_root, scale):
    from collections import Counter

    from roadflow.plans import graph as plans

    tables = f"{data_root}/{scale}"
    edges = plans.graph_edges(spark, tables).collect()
    degree = Counter()
    for e in edges:
        degree[e.srcKey] += 1
        degree[e.dstKey] += 1
    got = {r.vertexKey: r.degree for r in plans.vertex_degrees(spark, tables).collect()}
    assert got == dict(degree) and sum(got.values()) == 2 * len(edges)

    def utf8(text):
        return text.encode("utf-8")

    top = sorted(degree.items(), key=lambda kv: (-kv[1], utf8(kv[0])))[:10]
    assert [(r.vertexKey, r.degree) for r in plans.top_connected_points(spark, tables).collect()] == top

    read = [(e.point, e.srcKey, e.dstKey, 0.0 if e.congestionRatio is None else e.congestionRatio,
             0 if e.delaySeconds is None else e.delaySeconds) for e in edges]
    by_ratio = sorted(read, key=lambda r: (r[3], utf8(r[0]), utf8(r[1]), utf8(r[2]), -r[4]))[:10]
    by_delay = sorted(read, key=lambda r: (-r[4], utf8(r[0]), utf8(r[1]), utf8(r[2]), r[3]))[:10]
    cols = ["point", "srcKey", "dstKey", "congestionRatio", "delaySeconds"]
    assert [tuple(r[c] for c in cols) for r in plans.bottlenecks_by_ratio(spark, tables).collect()] == by_ratio
    assert [tuple(r[c] for c in cols) for r in plans.bottlenecks_by_delay(spark, tables).collect()] == by_delay


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_edges_match_brute_force(spark, data_root, scale):
    from roadflow.functions.vertex import vertex_key
    from roadflow.plans import graph as plans

    tables = f"{data_root}/{scale}"
    # Key text is Spark's double formatting, so each polyline's keys are taken from Spark.
    snaps = plans.graph_snapshots(spark, tables).select(
        "point", "currentSpeed", "freeFlowSpeed", "currentTravelTime", "freeFlowTravelTime",
        F.transform("coordinates", lambda c: vertex_key(c["latitude"], c["longitude"])).alias("keys")).collect()
    want = set()
    for s in snaps:
        if s.freeFlowSpeed is not None and s.freeFlowSpeed > 0:
            ratio = None if s.currentSpeed is None else s.currentSpeed / s.freeFlowSpeed
        else:
            ratio = 0.0
        delay = None if s.currentTravelTime is None or s.freeFlowTravelTime is None \
            else s.currentTravelTime - s.freeFlowTravelTime
        for a, b in zip(s.keys, s.keys[1:]):
            want.add((a, b, s.point, ratio, delay))
    got = [(r.srcKey, r.dstKey, r.point, r.congestionRatio, r.delaySeconds)
           for r in plans.snapshot_edges(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want
