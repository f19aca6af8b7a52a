"""Exact search for the vectors with the greatest inner products.

Vectors become integers and are dealt into blocks. Each query visits every block, where its
components add the block's weighted postings to an array with one score per row. Postings
that hold most rows are added together, as one matrix product. The best rows of each block
are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64         # an integer step is 1 / SCALE
BLOCK_ROWS = 2048  # vectors of a block, on average
QUERIES = 256      # queries scored together


class Postings:
    """Rows with a value other than zero, and these values, for each component. Components
    that most rows have form a matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.most = ids, int(np.abs(vectors).max(initial=0))
        common = 2 * np.count_nonzero(vectors, axis=0) > len(ids)
        self.common, self.rare = np.flatnonzero(common), np.flatnonzero(~common)
        self.matrix = vectors[:, self.common].T
        self.lists = [(rows, column[rows]) for column in vectors[:, self.rare].T for rows in [np.flatnonzero(column)]]

    def scores(self, queries: np.ndarray) -> np.ndarray:
        bound = self.most * int(np.abs(queries).max(initial=0)) * queries.shape[1]
        # Floating-point products are much faster, and exact while all sums are this small.
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        scores = queries[:, self.common].astype(kind) @ self.matrix.astype(kind)
        for weights, (rows, values) in zip(queries[:, self.rare].T.astype(kind), self.lists, strict=True):
            if len(rows):
                scores[:, rows] += weights[:, None] * values.astype(kind)
        return scores.astype(np.int32 if bound < 2**31 else np.int64)

    def best(self, query: int, scores: np.ndarray, k: int) -> np.ndarray:
        """The k best rows but the query's own; of equal scores the first, so smallest id."""
        rows = np.flatnonzero(self.ids != query)
        scores = scores[rows]
        if len(rows) <= k:
            return rows
        least = np.partition(scores, len(rows) - k)[len(rows) - k]
        above = np.flatnonzero(scores > least)
        return rows[np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[tuple[int, bool], np.ndarray, np.ndarray]]:
            """Pieces of equal block and kind with ids and vectors."""
            for batch in batches:
                keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
                ids, vectors, at = batch.column(2).to_numpy(), batch.column(3), 0
                for key, rows in groupby(keys):
                    end = at + len(list(rows))
                    for start in range(at, end, QUERIES if key[1] else end - at):
                        stop = min(end, start + QUERIES) if key[1] else end
                        part = vectors.slice(start, stop - start)
                        if len(set(part.value_lengths().to_pylist())) > 1:
                            raise ValueError("vectors differ in their number of components")
                        yield key, ids[start:stop], part.flatten().to_numpy().reshape(stop - start, -1)
                    at = end

        for (_, is_query), pieces in groupby(parts(), key=lambda part: part[0]):
            if not is_query:
                rows = list(pieces)
                block = Postings(np.concatenate([ids for _, ids, _ in rows]), np.concatenate([v for *_, v in rows]))
                continue
            for _, ids, vectors in pieces:
                scores = block.scores(vectors)
                found = [block.best(query, row, k) for query, row in zip(ids, scores, strict=True)]
                sizes = list(map(len, found))
                best = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, sizes)), pa.array(block.ids[best]),
                     pa.array(scores[np.repeat(np.arange(len(ids)), sizes), best].astype(np.int64))],
                    ["query_id", "vec_id", "score"])
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: the k vectors of greatest inner product with each
    query, but those of its own id; of equal scores the smaller vec_id first.

    Both tables have vec_id and embedding. A component x counts as floor(SCALE * x). Rows
    without id, with a null vector, or with null or non-finite components take no part;
    all others must have the same number of components, at least one, or the search fails. Of queries with the
    same id one is searched. Every row is scored for every query."""
    def usable(rows: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
                .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")))

    blocks = vectors.count() // BLOCK_ROWS + 1
    stored = usable(vectors).select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                                    F.lit(False).alias("is_query"), "vec_id", "vector")
    asked = usable(queries).dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.lit(True).alias("is_query"), "vec_id", "vector")
    filled = stored.select("block").distinct()
    found = (stored.unionByName(asked.join(filled, "block", "left_semi"))
             .repartition(blocks, "block").sortWithinPartitions("block", "is_query", "vec_id")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
