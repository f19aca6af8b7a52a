"""Removes passages that already stood earlier in a collection of texts.

A byte goes if a passage of PASSAGE bytes that covers it also starts earlier. In terms of
the longest-previous-factor array: a start whose longest earlier match has at least that
length. Sorting all starts by what follows them puts equal passages side by side, and the
nearest smaller position before a start in that order is an earlier match. Only passages
are compared, so their hashes serve as sorting order.

Comparing every start would move many times the size of the texts. So it is done twice:

1. Passages that share their least seed, a short run of bytes, form stretches. Equal
   passages have equal seeds, so most stretches are settled whole: their seed stands
   nowhere else, or an equal stretch stands earlier.
2. The passages of the other stretches, mostly around the ends of copies, are compared
   one by one.

In both, each task settles its own starts first and sends on one per passage or seed. So
what many texts share never meets in one task more than once per task that read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from roadflow.llm.shingles import mix
from roadflow.session import ensure_checkpoint_dir

PASSAGE = 100
SEED = 24
SEEDS = PASSAGE - SEED + 1  # seeds of a passage, and most passages in a stretch
CHUNK = 1 << 20             # bytes hashed and entries settled at a time
BUCKETS = 4                 # in each partition; one is settled at a time

# To compare; the same, with repeats inside; seed of unlike stretches; has an earlier match; for the second pass.
OPEN, REPEATING, MIXED, EARLIER, UNSURE = range(5)

# A stretch: hash to compare, hash of all it covers, document, first start, starts, and one of the above.
ENTRY = {"key": "<u8", "whole": "<u8", "doc": "<i8", "start": "<i4", "count": "<i4", "state": "u1"}
Entries = dict[str, np.ndarray]

_WEIGHTS = np.cumprod(np.full(16, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def run_hashes(data: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """Hash of length bytes from each start, read as words of eight bytes."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sums = np.zeros(len(starts), np.uint64)
    for weight, offset in zip(_WEIGHTS, [*range(0, length - 8, 8), length - 8], strict=False):
        sums += mix(words[starts + offset]) * weight
    return mix(sums)


def seed_hashes(data: np.ndarray) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - SEED + 1
    return mix(sum(words[offset:offset + count] * weight for offset, weight in zip((0, 8, 16), _WEIGHTS, strict=False)))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each run of width values, from the least so far in blocks of that width."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocked = padded.reshape(blocks, width)
    before = np.minimum.accumulate(blocked, axis=1).ravel()
    after = np.minimum.accumulate(blocked[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def chunks(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to pieces of about CHUNK bytes. Long texts are cut so that every passage
    is whole in one piece. Gives the bytes, and per text its document, offset and end."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for doc, text in texts:
        for offset in range(0, len(text) - PASSAGE + 1, CHUNK):
            part = text[offset:offset + CHUNK + PASSAGE - 1]
            parts.append((doc, offset, part))
            size += len(part)
            if size >= CHUNK:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]):
    docs, offsets, texts = zip(*parts, strict=True)
    return (np.frombuffer(b"".join(texts), np.uint8), np.array(docs, np.int64), np.array(offsets, np.int64),
            np.cumsum([len(text) for text in texts]))


def stretches(texts: Iterator[tuple[int, bytes]]) -> Iterator[Entries]:
    for data, docs, offsets, ends in chunks(texts):
        seeds = seed_hashes(data)
        least = sliding_least(seeds, SEEDS)
        place = np.arange(len(least))
        text = np.searchsorted(ends, place, "right")
        new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
        since = place - np.maximum.accumulate(np.where(new, place, 0))
        starts = np.flatnonzero((since % SEEDS == 0) & (place + PASSAGE <= ends[text]))
        text = text[starts]
        last = np.minimum(np.append(starts[1:] - 1, len(least) - 1), ends[text] - PASSAGE)
        # The first and last passage overlap, so together they tell the whole stretch.
        whole = mix(run_hashes(data, PASSAGE, starts) + (last - starts).astype(np.uint64)) ^ run_hashes(data, PASSAGE, last)
        # Equal passages inside a stretch hold its least seed at two places.
        hits = np.cumsum(np.append(0, seeds[:len(least)] == least))
        within = hits[last + 1] - hits[starts]
        within += (seeds[last[:, None] + np.arange(1, SEEDS)] == least[starts, None]).sum(axis=1)
        begins = np.concatenate([[0], ends[:-1]])[text]
        yield {"key": least[starts], "whole": whole, "doc": docs[text], "start": starts - begins + offsets[text],
               "count": last - starts + 1, "state": np.where(within > 1, REPEATING, OPEN)}


def single_passages(texts: Iterator[tuple[int, bytes, list]]) -> Iterator[Entries]:
    """Each passage of the given stretches (start, count) as an entry of its own."""
    for doc, text, spans in texts:
        if spans:
            starts = np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in spans])
            for part in np.split(starts, range(CHUNK, len(starts), CHUNK)):
                keys = run_hashes(np.frombuffer(text, np.uint8), PASSAGE, part)
                yield {"key": keys, "whole": np.zeros(len(part)), "doc": np.full(len(part), doc), "start": part,
                       "count": np.ones(len(part)), "state": np.full(len(part), OPEN)}


def joined(parts: list[Entries]) -> Entries:
    return {name: np.concatenate([np.zeros(0, kind), *(part[name].astype(kind, copy=False) for part in parts)])
            for name, kind in ENTRY.items()}


def settle(found: Entries) -> Entries:
    """Entries with the state that follows from each other. One unsettled entry per key is
    left for a comparison with other tasks."""
    fixed = found["state"] >= EARLIER
    settled = {name: values[fixed] for name, values in found.items()}
    rest = {name: values[~fixed] for name, values in found.items()}
    order = np.lexsort((rest["start"], rest["doc"], rest["whole"], rest["state"] == MIXED, rest["key"]))
    rest = {name: values[order] for name, values in rest.items()}
    key, state = rest["key"], rest["state"]
    if not len(key):
        return settled
    first_of_key = np.append(True, key[1:] != key[:-1])
    group = np.cumsum(first_of_key) - 1
    unlike = first_of_key | np.append(True, (rest["whole"][1:] != rest["whole"][:-1]) | (state[1:] != state[:-1]))
    mixed = (np.bincount(group, unlike) > 1) | (np.bincount(group, state == MIXED) > 0)
    # An entry with an equal one right before it, which is smaller in position, has an earlier match.
    rest["state"] = np.where(state == MIXED, MIXED, np.where(~unlike, EARLIER, np.where(mixed[group], UNSURE, state)))
    marks = {name: values[first_of_key & mixed[group]] for name, values in rest.items()}
    marks["state"] = np.full(len(marks["key"]), MIXED)
    kept = rest["state"] != MIXED
    return joined([settled, {name: values[kept] for name, values in rest.items()}, marks])


def _merged(entries: Entries) -> Entries:
    """Settled entries that follow each other in a document as one."""
    order = np.lexsort((entries["start"], entries["doc"], entries["state"]))
    entries = {name: values[order] for name, values in entries.items()}
    ends = entries["start"] + entries["count"]
    new = np.ones(len(ends), bool)
    new[1:] = ((entries["state"][1:] < EARLIER) | (entries["state"][1:] != entries["state"][:-1])
               | (entries["doc"][1:] != entries["doc"][:-1]) | (entries["start"][1:] != ends[:-1]))
    first = np.flatnonzero(new)
    merged = {name: values[first] for name, values in entries.items()}
    if len(first):
        merged["count"] = np.add.reduceat(entries["count"], first)
    return merged


def _planes(values: np.ndarray) -> bytes:
    """First bytes of all values, then second bytes and so on; high bytes repeat, so they
    compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _send(parts: Iterator[Entries], buckets: int) -> Iterator[pa.RecordBatch]:
    """Settles a task's entries and packs them by bucket of their key."""
    def packed(held: list[Entries]) -> pa.RecordBatch:
        entries = _merged(settle(joined(held)))
        bucket = (entries["key"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        compress = ZstdCompressor(level=1).compress
        rows = [compress(b"".join(_planes(entries[name][part].astype(kind)) for name, kind in ENTRY.items()))
                for part in np.split(order, starts[1:])] if len(order) else []
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(rows, pa.binary())], ["bucket", "entries"])

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part["key"])
        if size >= CHUNK:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _unpacked(row: bytes) -> Entries:
    row, at, entries = ZstdDecompressor().decompress(row), 0, {}
    n = len(row) // sum(np.dtype(kind).itemsize for kind in ENTRY.values())
    for name, kind in ENTRY.items():
        size = np.dtype(kind).itemsize
        planes = np.frombuffer(row, np.uint8, n * size, at).reshape(size, n)
        entries[name] = np.ascontiguousarray(planes.T).view(kind).ravel()
        at += n * size
    return entries


def _receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles the entries of all tasks, one bucket after the other."""
    for _, rows in groupby(_rows(batches), itemgetter(0)):
        entries = settle(joined([_unpacked(row) for _, row in rows]))
        entries["state"] = np.where(entries["state"] == REPEATING, UNSURE, entries["state"])
        entries = _merged({name: values[entries["state"] >= EARLIER] for name, values in entries.items()})
        for at in range(0, len(entries["doc"]), 1 << 16):
            part = {name: values[at:at + (1 << 16)] for name, values in entries.items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["doc"], pa.int64()), pa.array(part["start"], pa.int32()), pa.array(part["count"], pa.int32()),
                 pa.array(part["state"] == UNSURE)], ["doc_id", "start", "count", "unsure"])


def _settled(rows: DataFrame, parts) -> DataFrame:
    """Ranges of starts with an earlier match, or unsure ones, among the entries that parts
    makes of each task's rows."""
    buckets = BUCKETS * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.mapInArrow(lambda batches: _send(parts(batches), buckets), "bucket long, entries binary")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_receive, "doc_id long, start int, count int, unsure boolean"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in _rows([batch]):
            change = np.zeros(len(text) + 1, np.int64)
            for span in spans or ():
                change[span["start"]] += 1
                change[min(span["start"] + span["count"] + PASSAGE - 1, len(text))] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((doc, len(text), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()) if len(text) else 0,
                        kept))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the bytes that remain, of each row.

    docs has doc_id and text. Earlier means a smaller doc_id, or the same document and an
    earlier start. Whether a passage is a repeat is judged on the input. Null texts are
    empty. Rows without doc_id stay whole and nothing counts as their repeat; doc_id should
    be unique, and rows that share one lose each other's ranges too."""
    ensure_checkpoint_dir(docs.sparkSession)
    # With a column name of its own, the plan of the texts is the same in both joins below, so
    # they read one shuffle of them. Spark drops a renaming to the old name in one join only.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    named = texts.where("doc IS NOT NULL")

    def spans(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    first = _settled(named, lambda batches: stretches(_rows(batches))).checkpoint()
    second = _settled(named.join(spans(first.where("unsure")), "doc"),
                      lambda batches: single_passages(_rows(batches)))
    repeats = spans(first.where("NOT unsure").unionByName(second))
    cut = named.join(repeats, "doc", "left")
    return cut.unionByName(texts.where("doc IS NULL").withColumn("spans", F.lit(None))).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
