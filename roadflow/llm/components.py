"""Connected components of large graphs by contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_checkpoint_dir

ONE_TASK = 1 << 18   # edges that one task may connect; they take about 50 MB there


def _merge(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """An edge a, b from the least node that a partition's edges connect b with, for each b;
    with whole, these least nodes get an edge to themselves."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    found = [(root, node) for node in above if (root := top(node)) != node or whole]
    for start in range(0, len(found), 65536):
        part = found[start:start + 65536]
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*part, strict=True)], ["a", "b"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, whole=False)


def _components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, whole=True)


def _reduced(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct().mapInArrow(_stars, "a long, b long").checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: node long, component long.

    edges has two long columns, the ends in any order; component is the smallest node
    in reach. Each pass first connects the edges within each task. Then every node joins
    its neighbour of least rank and the edges between the merged nodes remain. Ranks are
    node numbers at first and drawn anew for each later pass, so the number of passes
    grows with the logarithm of the longest chain. Tables that are joined on a
    node are written first: the joins then read plain shuffles, whose large partitions
    Spark splits, so a node with very many neighbours does not hold up one task. Once no more
    than ONE_TASK edges remain, one task connects them all."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    edges = _reduced(edges.select(F.col(a).alias("a"), F.col(b).alias("b")))
    if (left := edges.count()) <= ONE_TASK:
        return edges.coalesce(1).mapInArrow(_components, "component long, node long").select("node", "component")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while left > ONE_TASK:
        ends = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        near = F.explode(F.array("a", "b")).alias("near")
        rank = F.xxhash64("near", F.lit(turn)) if turn else F.lit(0)
        joined = (ends.select("a", near).groupBy("a")
                  .agg(F.min_by("near", F.struct(rank, "near")).alias("into")).checkpoint())
        labels = (labels.join(joined.withColumnRenamed("a", "label"), "label", "left")
                  .select("node", F.coalesce("into", "label").alias("label"))).checkpoint()
        edges = _reduced(
            edges.join(joined.withColumnRenamed("into", "to_a"), "a")
            .join(joined.select(F.col("a").alias("b"), F.col("into").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")))
        turn, left = turn + 1, edges.count()
    last = edges.coalesce(1).mapInArrow(_components, "into long, label long")
    labels = labels.join(last, "label", "left").select("node", F.coalesce("into", "label").alias("label")).checkpoint()
    least = labels.groupBy("label").agg(F.min("node").alias("component")).checkpoint()
    return labels.join(least, "label").select("node", "component")
