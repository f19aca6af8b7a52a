"""Near-duplicate documents by a forest of sorted MinHash signatures.

Documents whose word shingles overlap by at least a given share are linked, and
linked documents form a component. The steps:

1. Each text becomes a set of shingles and a signature of one byte per hash function.
   Equal sets are one node from here on.
2. Signatures are sorted in several orders, each starting at another hash function. A row
   is compared with all rows that share a short prefix with it or, where these are too
   many, with those that share the longest: the more crowded a region, the deeper the
   prefix. Neighbours with very similar signatures form groups; other similar neighbours
   are compared directly.
3. Within a group every set is described by its difference from a centre: the shingles
   that most members have. Differences are small, and the overlap of any two sets
   follows exactly from them, so groups of thousands need no comparison of all pairs.
4. Sets close enough to the centre are linked with the member nearest to it. Each other
   set is compared with those that share a part of its difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadflow.llm.components import connected_components
from roadflow.llm.shingles import mix, shingle_set
from roadflow.session import ensure_checkpoint_dir

HASHES = 64       # bytes of a signature
ORDERS = 16       # sorted orders; order t starts at hash t * HASHES / ORDERS
PREFIX = 2        # least bytes that compared rows share at the start of an order
NEIGHBOURS = 64   # rows before each row that it is compared with in each order
OVERLAP = 0.85    # least overlap of linked documents, unless another is asked for

_FACTORS = (np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))[:, None]


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the least hash of the set under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 8192):
        np.minimum(least, (shingles[None, start:start + 8192] * _FACTORS).min(axis=1), out=least)
    return mix(least).astype(np.uint8).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column(1)]
        data = [s.tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([np.array([xxh3_64_intdigest(d), xxh3_64_intdigest(d, 1)], np.uint64).tobytes() for d in data],
                      pa.binary()),
             pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"])


def sign_texts(docs: DataFrame) -> DataFrame:
    """Size, 128-bit key and signature of each document's shingle set."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, signature binary"))


def equal_bytes(overlap: float, deviations: int) -> float:
    """Equal signature bytes of two sets with this overlap, so many standard deviations
    below the mean."""
    return HASHES * overlap - deviations * sqrt(HASHES * overlap * (1 - overlap))


def _connect(top: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Joins rows x with rows y. top has the least row that each row is connected with."""
    while (apart := top[x] != top[y]).any():
        x, y = x[apart], y[apart]
        ends = top[x], top[y]
        np.minimum.at(top, np.maximum(*ends), np.minimum(*ends))
        while (top[top] != top).any():
            top[:] = top[top]


def _compared(ids: np.ndarray, labels: np.ndarray, heads: np.ndarray, alike: int, close: int):
    """Compares rows, the later one not among the first, which have heads: one row of the
    group of close rows that each is in. Gives the heads of all rows and the pairs to
    report. A row that is new to a group is paired with its head only, and rows that are
    alike but not close only with those of other groups, so large groups give few pairs."""
    known = len(heads)
    region = np.concatenate([[0], np.cumsum((labels[1:, :PREFIX + 1] != labels[:-1, :PREFIX + 1]).any(axis=1))])
    _, first, group = np.unique(heads, return_index=True, return_inverse=True)
    top = np.concatenate([first[group], np.arange(known, len(ids))])
    rows, others = np.arange(known, len(ids)), []
    for step in range(1, NEIGHBOURS + 1):
        rows = rows[rows >= step]
        rows = rows[region[rows] == region[rows - step]]
        if not len(rows):
            break
        equal = (labels[rows, 1:] == labels[rows - step, 1:]).sum(axis=1)
        near = rows[equal >= close]
        _connect(top, near, near - step)
        other = rows[(equal >= alike) & (equal < close)]
        others.append((other, other - step))
    before = np.concatenate([heads, ids[known:]])
    heads = before[top]
    x, y = (np.concatenate([np.zeros(0, np.int64), *rows]) for rows in (zip(*others, strict=True) if others else ((), ())))
    apart, moved = top[x] != top[y], heads != before
    a, b = np.concatenate([ids[x[apart]], heads[moved]]), np.concatenate([ids[y[apart]], before[moved]])
    return heads, _pair_rows(np.minimum(a, b), np.maximum(a, b), np.arange(len(a)) >= apart.sum())


def _pair_rows(a: np.ndarray, b: np.ndarray | None, close: np.ndarray | None, labels: np.ndarray | None = None):
    ends = pa.nulls(len(a), pa.binary()) if labels is None else pa.array([row.tobytes() for row in labels], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64()),
         pa.nulls(len(a), pa.bool_()) if close is None else pa.array(close), ends], ["a", "b", "close", "label"])


def _neighbours(alike: int, close: int):
    """Pairs that connect rows close to each other in an order, and other pairs with at least
    alike equal bytes; rows come sorted by label. The first and last rows of the partition
    follow with their labels."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, heads = np.zeros(0, np.int64), np.zeros((0, HASHES + 1), np.uint8), np.zeros(0, np.int64)
        first_ids, first_labels = ids, labels
        for batch in batches:
            known = len(ids)
            data = b"".join(batch.column(1).to_pylist())
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            labels = np.concatenate([labels, np.frombuffer(data, np.uint8).reshape(-1, HASHES + 1)])
            heads, found = _compared(ids, labels, heads, alike, close)
            yield found
            if (missing := NEIGHBOURS - len(first_ids)) > 0:
                first_ids = np.concatenate([first_ids, ids[known:known + missing]])
                first_labels = np.concatenate([first_labels, labels[known:known + missing]])
            ids, labels, heads = ids[-NEIGHBOURS:], labels[-NEIGHBOURS:], heads[-NEIGHBOURS:]
        yield _pair_rows(first_ids, None, None, first_labels)
        yield _pair_rows(ids, None, None, labels)
    return pairs


def similar_neighbours(signed: DataFrame, overlap: float) -> DataFrame:
    """Pairs a < b of rows that may overlap by so much and stand near each other in one of the
    sorted orders. Those with close connect the groups of rows with very similar signatures.

    Rows on both sides of a border between partitions are compared in a second pass. It has
    at most 2 * NEIGHBOURS short rows for each partition, so one task takes them all."""
    step = HASHES // ORDERS
    labels = [F.concat(F.lit(bytes([t])), F.substring("signature", t * step + 1, HASHES),
                       F.substring("signature", 1, t * step)) for t in range(ORDERS)]
    search = _neighbours(floor(equal_bytes(overlap, 4)), ceil(equal_bytes(overlap, 3)))
    kind = "a long, b long, close boolean, label binary"
    found = (signed.select("doc_id", F.explode(F.array(*labels)).alias("label"))
             .repartitionByRange("label", "doc_id").sortWithinPartitions("label", "doc_id")
             .mapInArrow(search, kind).checkpoint())
    borders = (found.where("label IS NOT NULL").select("a", "label").repartition(1).dropDuplicates()
               .sortWithinPartitions("label", "a").mapInArrow(search, kind))
    return found.unionByName(borders).where("a <> b").select("a", "b", "close").distinct()


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple[bytes, np.ndarray] = b"", np.zeros(0, np.uint64)
    for batch in batches:
        sizes, firsts, found = [], [], []
        for text, first in zip(batch.column(3), batch.column(4), strict=True):
            own, pivot = shingle_set(text.as_py()), first.as_py()
            if pivot != last[0]:
                last = pivot, shingle_set(pivot)
            sizes.append(len(own))
            firsts.append(len(last[1]))
            found.append(np.setxor1d(own, last[1], assume_unique=True).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(3)), pa.array(sizes, pa.int64()), pa.array(firsts, pa.int64()),
             pa.array(found, pa.list_(pa.int64()))], ["first", "doc_id", "grouped", "size", "first_size", "apart"])


def differences(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingles that only one text of each pair has, as column apart, and the sizes
    of both sets. pairs has first, doc_id and grouped."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    firsts = texts.withColumnsRenamed({"doc_id": "first", "text": "first_text"})
    return (pairs.join(firsts, "first").join(texts, "doc_id").select("first", "doc_id", "grouped", "text", "first_text")
            .mapInArrow(_differences, "first long, doc_id long, grouped boolean, size long, first_size long, "
                                      "apart array<long>")
            .dropDuplicates(["first", "doc_id", "grouped"]).checkpoint())


def centred(apart: DataFrame) -> DataFrame:
    """group, doc_id, size and apart: the shingles in which a set differs from those that
    most members of its group have. apart holds the differences from the first member."""
    members = apart.groupBy("group").agg(F.count("*").alias("members"))
    usual = (apart.select("group", F.explode("apart").alias("shingle")).groupBy("group", "shingle").count()
             .join(members, "group").where("2 * count > members")
             .groupBy("group").agg(F.collect_list("shingle").alias("usual")).checkpoint())
    return (apart.join(usual, "group", "left")
            .withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
            .select("group", "doc_id", "size", F.concat(F.array_except("apart", "usual"),
                                                        F.array_except("usual", "apart")).alias("apart"))
            .checkpoint())


def _fraction(overlap: float) -> tuple[int, int]:
    return Fraction(overlap).limit_denominator(1000).as_integer_ratio()


def group_links(apart: DataFrame, overlap: float) -> DataFrame:
    """Links a, b that connect all sets of a group that overlap enough.

    Sets x and y differ in |apart x| + |apart y| - 2 * common shingles, and are linked
    if that is at most (1 - s) / (1 + s) of |x| + |y| for a least overlap s. With
    far = (1 + s) |apart| - (1 - s) |x|, scaled to integers, this reads
    far x + far y <= 2 (1 + s) * common. So whoever is linked with any set without
    common shingles is linked with the set of least far, the hub. The others need a
    number of common shingles. With both sides sorted, one of these is among the first of
    either, so only these few are joined. The rarest shingles of the group come first, so
    few sets meet at any of them."""
    share, whole = _fraction(overlap)
    unit = 2 * (whole + share)
    rows = apart.withColumn("far", unit // 2 * F.size("apart") - (whole - share) * F.col("size"))
    hubs = rows.groupBy("group").agg(F.min(F.struct("far", "doc_id")).alias("hub")).checkpoint()
    rows = rows.join(hubs, "group").withColumn("outside", F.expr("far + hub.far > 0")).checkpoint()
    near = rows.where("NOT outside").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))

    # Common shingles that a set needs with one outside, and at least with any.
    outer = F.ceil((F.col("far") + 1 - F.col("hub.far")) / unit)
    least = F.when(F.col("outside"), F.ceil((F.col("far") + F.col("hub.far")) / unit)).otherwise(outer)
    each = rows.select("group", "doc_id", "far", "outside", F.size("apart").alias("n"), least.alias("least"),
                       outer.alias("outer"), F.explode("apart").alias("shingle"))
    shared_by = each.groupBy("group", "shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    place = F.row_number().over(Window.partitionBy("group", "doc_id").orderBy(F.desc("sets"), F.desc("shingle")))
    parts = (each.join(shared_by, ["group", "shingle"]).withColumn("place", place).where("place >= least")
             .withColumn("outer", F.expr("place >= outer")).drop("least", "place", "sets").checkpoint())
    other = parts.withColumnsRenamed({"doc_id": "b", "far": "far_b", "n": "n_b", "outside": "outside_b", "outer": "outer_b"})
    pairs = (parts.where("outside").join(other, ["group", "shingle"])
             .where(f"(NOT outside_b OR (doc_id < b AND outer AND outer_b)) AND far + far_b <= {unit} * least(n, n_b)")
             .select("group", F.col("doc_id").alias("a"), "b").distinct())
    a, b = (rows.select("group", F.col("doc_id").alias(x), F.col("far").alias(f"far_{x}"),
                        F.col("apart").alias(f"apart_{x}")) for x in "ab")
    shared = (pairs.join(a, ["group", "a"]).join(b, ["group", "b"])
              .where(f"far_a + far_b <= {unit} * size(array_intersect(apart_a, apart_b))").select("a", "b"))
    return near.unionByName(shared)


def links(docs: DataFrame, alike: DataFrame, overlap: float) -> DataFrame:
    """Links a, b between documents whose sets overlap enough. alike has pairs a, b of
    similar signatures; those with close connect groups."""
    share, whole = _fraction(overlap)
    groups = connected_components(alike.where("close").select("a", "b")).checkpoint()
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab")
    direct = (alike.where("NOT close").join(a, "a", "left").join(b, "b", "left")
              .where("coalesce(group_a, a) <> coalesce(group_b, b)"))
    pairs = (groups.select(F.col("component").alias("first"), F.col("node").alias("doc_id"), F.lit(True).alias("grouped"))
             .unionByName(direct.select(F.col("a").alias("first"), F.col("b").alias("doc_id"),
                                        F.lit(False).alias("grouped"))))
    apart = differences(docs, pairs)
    confirmed = apart.where(f"NOT grouped AND {whole + share} * size(apart) <= {whole - share} * (size + first_size)")
    return (group_links(centred(apart.where("grouped").withColumnRenamed("first", "group")), overlap)
            .unionByName(confirmed.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))


def near_copies(docs: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of docs (doc_id, text).

    Documents are linked if their shingle sets have at least this overlap, a share of the
    shingles of both in steps of a thousandth.
    component_id is the smallest doc_id in reach over links, kept marks that document.
    A text without words, or null, has no shingles and no links. Texts of fewer than five
    words are one shingle. Rows that share a doc_id each get a result; of those with the
    same least doc_id and unlike texts one text is compared. Other columns are ignored."""
    ensure_checkpoint_dir(docs.sparkSession)
    signed = sign_texts(docs).checkpoint()
    nodes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
             .agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature")).checkpoint())
    alike = similar_neighbours(nodes.select(F.col("node").alias("doc_id"), "signature"), overlap).checkpoint()
    classes = (nodes.select("set_key", "node").join(connected_components(links(docs, alike, overlap)), "node", "left")
               .select("set_key", F.coalesce("component", "node").alias("component_id")).checkpoint())
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
