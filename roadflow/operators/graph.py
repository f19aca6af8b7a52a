"""Directed road multigraph from segment polylines.

A vertex is a polyline coordinate (exact match, no snapping); an edge joins
consecutive coordinates of a location's polyline and carries that snapshot's
congestion ratio and delay. Edges are distinct by (srcKey, dstKey, point,
ratio, delay), so one road step seen under several traffic states yields
parallel edges. Everything stays in DataFrames: vertices and edges are two
tables, degrees and rankings are aggregates and top-k sorts over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.functions import metrics
from roadflow.functions.vertex import vertex_id, vertex_id32, vertex_key

READING_KEYS = ["point", "currentSpeed", "freeFlowSpeed", "currentTravelTime", "freeFlowTravelTime"]
SNAPSHOT_COLUMNS = [*READING_KEYS, "confidence", "roadClosure", "frc", "coordinates", "partition", "offset"]
EDGE_KEY = ["srcKey", "dstKey", "point", "congestionRatio", "delaySeconds"]
EDGE_COLUMNS = ["srcId", "dstId", "srcKey", "dstKey", "point", "congestionRatio", "delaySeconds"]
RANKED_EDGE_COLUMNS = ["point", "srcId", "dstId", "srcKey", "dstKey", "congestionRatio", "delaySeconds"]


def usable_polylines(observations: DataFrame) -> DataFrame:
    """Keep records whose polyline is non-null with at least two points."""
    return observations.where(F.col("coordinates").isNotNull() & (F.size("coordinates") >= 2))


def dedupe_snapshots(observations: DataFrame, order_by: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One snapshot per (point, both speeds, both travel times), nulls equal.

    Geometry is not part of the key. The record with the lowest ``order_by``
    value is kept whole, so the choice is deterministic. Runs as a partial +
    final aggregate, so a hot location is combined map-side before the
    shuffle.
    """
    rest = [c for c in observations.columns if c not in READING_KEYS]
    best = F.min_by(F.struct(*rest), F.struct(*order_by)).alias("best")
    kept = observations.groupBy(*READING_KEYS).agg(best)
    return kept.select(*READING_KEYS, *[F.col("best." + c).alias(c) for c in rest])


def graph_snapshots(observations: DataFrame) -> DataFrame:
    """Usable, deduplicated snapshots (no trimming, filling or validity filter)."""
    return dedupe_snapshots(usable_polylines(observations)).select(*SNAPSHOT_COLUMNS)


def limit_snapshots(snapshots: DataFrame, n: int | None = 5) -> DataFrame:
    """A fixed sample for test runs: the ``n`` snapshots with the lowest
    (partition, offset); ``None`` keeps all. Planned as a top-k, not a sort."""
    if n is None:
        return snapshots
    return snapshots.orderBy("partition", "offset").limit(n)


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("point", "currentSpeed", "freeFlowSpeed",
                            F.size("coordinates").alias("num_coordinates"),
                            "partition", "offset")


def explode_polyline(snapshots: DataFrame) -> DataFrame:
    """One row per polyline coordinate with its 0-based ``idx``."""
    return snapshots.select(
        *READING_KEYS, "partition", "offset",
        F.posexplode("coordinates").alias("idx", "coord")).select(
        *READING_KEYS, "partition", "offset", "idx",
        F.col("coord.latitude").alias("latitude"),
        F.col("coord.longitude").alias("longitude"))


def graph_vertices(points: DataFrame) -> DataFrame:
    """Distinct coordinates with their text key and 64-bit id."""
    coords = points.select("latitude", "longitude").distinct()
    key = vertex_key(F.col("latitude"), F.col("longitude"))
    return coords.select(vertex_id(key).alias("vertexId"), key.alias("vertexKey"),
                         "latitude", "longitude")


def _with_ids(edges: DataFrame) -> DataFrame:
    return edges.select(vertex_id(F.col("srcKey")).alias("srcId"),
                        vertex_id(F.col("dstKey")).alias("dstId"), *EDGE_KEY)


def _edge_metrics() -> list:
    """Ratio and delay of the snapshot an edge starts from."""
    return [metrics.edge_ratio(F.col("currentSpeed"), F.col("freeFlowSpeed")).alias("congestionRatio"),
            metrics.delay_seconds(F.col("currentTravelTime"), F.col("freeFlowTravelTime")).alias("delaySeconds")]


def graph_edges(points: DataFrame) -> DataFrame:
    """Edges between consecutive positions of each location's polylines.

    Position ``i`` of any snapshot of a point links to position ``i + 1`` of
    any snapshot of the same point (null points give no edges). Both sides
    are reduced to distinct values before the equi-join on (point, idx), so
    the join never forms the m x m pairs of m identical snapshots; its output
    is bounded by the distinct edges themselves.
    """
    keyed = points.where(F.col("point").isNotNull()).select(
        "point", "idx", vertex_key(F.col("latitude"), F.col("longitude")).alias("vkey"),
        *_edge_metrics())
    # One shuffle of distinct positions feeds both join sides (the exchange
    # is reused), so the parse and snapshot dedupe run once.
    positions = keyed.distinct()
    src = positions.select("point", (F.col("idx") + 1).alias("next_idx"),
                           F.col("vkey").alias("srcKey"), "congestionRatio", "delaySeconds")
    dst = positions.select("point", F.col("idx").alias("next_idx"), F.col("vkey").alias("dstKey")).distinct()
    pairs = src.join(dst, ["point", "next_idx"], "inner")
    return _with_ids(pairs.select(*EDGE_KEY).distinct()).select(*EDGE_COLUMNS)


def snapshot_edges(snapshots: DataFrame) -> DataFrame:
    """Edges formed only inside each snapshot's own polyline (no join):
    consecutive pairs are built with array functions and exploded."""
    coords = F.col("coordinates")
    n = F.size(coords)
    keys = F.transform(coords, lambda c: vertex_key(c["latitude"], c["longitude"]))
    steps = F.arrays_zip(F.slice(keys, 1, n - 1).alias("s"), F.slice(keys, 2, n - 1).alias("d"))
    exploded = snapshots.select("point", *_edge_metrics(), F.explode(steps).alias("step"))
    edges = exploded.select(F.col("step.s").alias("srcKey"), F.col("step.d").alias("dstKey"),
                            "point", "congestionRatio", "delaySeconds").distinct()
    return _with_ids(edges).select(*EDGE_COLUMNS)


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex and edge counts in one row, from a single aggregate (no join)."""
    tagged = (vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
              .unionByName(edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return tagged.agg(F.sum("v").cast("long").alias("num_vertices"),
                      F.sum("e").cast("long").alias("num_edges"))


def _degrees(edges: DataFrame, src: str, dst: str, out: str) -> DataFrame:
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(out))
    return ends.groupBy(out).agg(F.count(F.lit(1)).alias("degree"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree per vertex key; parallel edges each count and
    a self-loop counts twice. Vertices without edges are absent."""
    deg = _degrees(edges, "srcKey", "dstKey", "vertexKey")
    return deg.select(vertex_id(F.col("vertexKey")).alias("vertexId"), "vertexKey", "degree")


def top_connected_points(degrees: DataFrame, k: int = 10) -> DataFrame:
    return degrees.orderBy(F.desc("degree"), F.asc("vertexKey")).limit(k)


def _ranked_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        "point", "srcId", "dstId", "srcKey", "dstKey",
        F.coalesce(F.col("congestionRatio"), F.lit(0.0)).alias("congestionRatio"),
        F.coalesce(F.col("delaySeconds"), F.lit(0)).alias("delaySeconds"))


def bottlenecks_by_ratio(edges: DataFrame, k: int = 10) -> DataFrame:
    """Edges with the lowest congestion ratio (nulls read as 0.0 / 0); ties by
    point, srcKey, dstKey, then higher delay first."""
    return _ranked_edges(edges).orderBy(
        F.asc("congestionRatio"), "point", "srcKey", "dstKey", F.desc("delaySeconds")).limit(k)


def bottlenecks_by_delay(edges: DataFrame, k: int = 10) -> DataFrame:
    """Edges with the highest delay (nulls read as 0 / 0.0); ties by point,
    srcKey, dstKey, then lower ratio first."""
    return _ranked_edges(edges).orderBy(
        F.desc("delaySeconds"), "point", "srcKey", "dstKey", F.asc("congestionRatio")).limit(k)


# ---- 31-bit compatibility ids -------------------------------------------

def vertex_ids_hash32(vertices: DataFrame) -> DataFrame:
    return vertices.select("vertexKey", vertex_id32(F.col("vertexKey")).alias("vertexId32"))


def _edges32(edges: DataFrame) -> DataFrame:
    return edges.select(vertex_id32(F.col("srcKey")).alias("srcId32"),
                        vertex_id32(F.col("dstKey")).alias("dstId32"),
                        "point", "congestionRatio", "delaySeconds").distinct()


def graph_size_hash32(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Counts after 31-bit ids merge colliding coordinates."""
    v32 = vertex_ids_hash32(vertices).select("vertexId32").distinct()
    tagged = (v32.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
              .unionByName(_edges32(edges).select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return tagged.agg(F.sum("v").cast("long").alias("num_vertices"),
                      F.sum("e").cast("long").alias("num_edges"))


def top_connected_points_hash32(edges: DataFrame, k: int = 10) -> DataFrame:
    deg = _degrees(_edges32(edges), "srcId32", "dstId32", "vertexId32")
    return deg.orderBy(F.desc("degree"), F.asc("vertexId32")).limit(k)


# ---- the whole graph report ----------------------------------------------

@dataclass
class RoadGraph:
    """A property graph as two DataFrames."""
    vertices: DataFrame
    edges: DataFrame


def build_graph(snapshots: DataFrame) -> RoadGraph:
    points = explode_polyline(snapshots)
    return RoadGraph(graph_vertices(points), graph_edges(points))


RANKING_COLUMNS = ["ranking", "rank", "vertexId", "vertexKey", "degree", *RANKED_EDGE_COLUMNS]


def rankings(graph: RoadGraph, k: int = 10) -> DataFrame:
    """The three top-k lists in one table: 'connected', 'ratio', 'delay', with
    a 1-based ``rank``; columns a ranking does not use are null."""
    def tag(df: DataFrame, name: str, order) -> DataFrame:
        # k rows at most: numbering them is a single tiny task by design.
        ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        cols = []
        for c in RANKING_COLUMNS:
            if c == "ranking":
                cols.append(F.lit(name).alias("ranking"))
            elif c in ranked.columns:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).alias(c))
        return ranked.select(*cols)

    top = top_connected_points(vertex_degrees(graph.edges), k)
    ratio = bottlenecks_by_ratio(graph.edges, k)
    delay = bottlenecks_by_delay(graph.edges, k)
    parts = [
        tag(top, "connected", [F.desc("degree"), F.asc("vertexKey")]),
        tag(ratio, "ratio", [F.asc("congestionRatio"), "point", "srcKey", "dstKey", F.desc("delaySeconds")]),
        tag(delay, "delay", [F.desc("delaySeconds"), "point", "srcKey", "dstKey", F.asc("congestionRatio")]),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "ranking", "rank", F.col("vertexId").cast("long"), F.col("vertexKey").cast("string"),
        F.col("degree").cast("long"), F.col("point").cast("string"), F.col("srcId").cast("long"),
        F.col("dstId").cast("long"), F.col("srcKey").cast("string"), F.col("dstKey").cast("string"),
        F.col("congestionRatio").cast("double"), F.col("delaySeconds").cast("int"))
