"""Finds benchmark items in training documents by greedy string tiling.

A benchmark item leaks if enough of its words stand in a document, in runs of a least
length. Runs may be reordered or have other text between them: each is a tile, and tiles
never overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shingles import mix, word_hashes

RUN = 8            # least words of a tile in a long item
SHORT_RUN = 4      # and in a short one
COVERED = 0.6      # least share of an item's words under tiles
BLOCK = 32 << 20   # bytes of benchmark text per pass over the documents

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BASE = 0x9E3779B97F4A7C15


def words_of(text: bytes | None) -> np.ndarray:
    return word_hashes(_WORD.findall((text or b"").lower()))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)), dtype=np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of each run of length words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) - length + 1, np.uint64)
    for power, start in zip(_powers(length), range(length), strict=False):
        sums += words[start:start + len(sums)] * power
    return mix(sums)


class Rolling:
    """Hashes of runs of any length in one pass each, from prefix sums. Sums are lifted to
    the highest power, so equal runs have equal hashes wherever they start."""

    def __init__(self, words: np.ndarray, powers: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:len(words)], dtype=np.uint64)])
        self.lift = powers[::-1][:len(words) + 1]
        self.free = np.ones(len(words), bool)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs that no tile touches."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.lift[starts]


def tile(doc: np.ndarray, item: np.ndarray, least: int = RUN) -> list[tuple[int, int, int]]:
    """Tiles (start in doc, start in item, length): the longest common run of words that
    are still free, again and again, the first in doc and item where several tie."""
    powers = _powers(max(len(doc), len(item)))
    ours, theirs = Rolling(doc, powers), Rolling(item, powers)

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        (i, x), (j, y) = ours.runs(length), theirs.runs(length)
        found = np.isin(x, y)
        return i[found], x[found], j, y

    tiles, top = [], len(item)
    while True:
        low, high = least - 1, min(top, len(doc))
        while low < high:  # a common run of some length holds one of each smaller length
            middle = (low + high + 1) // 2
            if len(common(middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < least:
            return sorted(tiles)
        top = low
        i, x, j, y = common(low)
        for start, value in zip(i.tolist(), x, strict=True):
            if ours.free[start:start + low].all():
                for other in j[y == value].tolist():
                    if theirs.free[other:other + low].all():
                        ours.free[start:start + low] = theirs.free[other:other + low] = False
                        tiles.append((start, other, low))
                        break


def least_run(size: int) -> int:
    """Least words of a tile in an item of this many words: a quarter of them within bounds.
    Items of fewer than RUN words are one tile."""
    return size if size < RUN else min(RUN, max(SHORT_RUN, size // 4))


@dataclass
class Items:
    """Benchmark items of one pass with their seeds, the hashes of all runs of the least
    length of a tile."""
    ids: list[int]
    words: list[np.ndarray]

    def __post_init__(self):
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for n, words in enumerate(self.words):
            if len(words):
                length = least_run(len(words))
                by_length.setdefault(length, []).append((np.unique(run_hashes(words, length)), n))
        for length, rows in by_length.items():
            seeds = np.concatenate([hashes for hashes, _ in rows])
            owner = np.concatenate([np.full(len(hashes), n) for hashes, n in rows])
            order = np.argsort(seeds, kind="stable")
            self.seeds[length] = seeds[order], owner[order]

    def in_document(self, words: np.ndarray, covered: float) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """Item id, its words and its tiles for each item whose seeds cover enough of it."""
        for length, (seeds, owner) in self.seeds.items():
            runs = run_hashes(words, length)
            place = np.searchsorted(seeds, runs)
            hits = np.flatnonzero(seeds[np.minimum(place, len(seeds) - 1)] == runs)
            if not len(hits):
                continue
            ends = np.searchsorted(seeds, runs[hits], "right")
            found: dict[int, list[int]] = {}
            for hit, first, end in zip(hits.tolist(), place[hits].tolist(), ends.tolist(), strict=True):
                for n in owner[first:end].tolist():
                    found.setdefault(n, []).append(hit)
            for n, starts in found.items():
                # Only words under seeds can be in a tile; breaks between them match nothing.
                near = np.unique(np.add.outer(starts, np.arange(length)))
                if len(near) / len(self.words[n]) < covered:
                    continue
                breaks = np.flatnonzero(np.diff(near) > 1) + 1
                text = np.insert(words[near], breaks, np.arange(1, len(breaks) + 1, dtype=np.uint64))
                places = np.insert(near, breaks, -1)
                tiles = tile(text, self.words[n], length)
                yield self.ids[n], len(self.words[n]), [(int(places[i]), j, size) for i, j, size in tiles]


LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word:long,item_word:long,words:long>>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """doc_id, item_id, coverage and tiles of each benchmark item found in a document.

    docs has doc_id and text, benchmark has item_id and text; words are runs of letters
    and digits, A-Z in lower case. coverage is the share of the item's words under tiles,
    at least covered. Items of fewer than RUN words must stand there whole. Null or empty
    texts match nothing. Repeated rows give repeated results. The benchmark is read in
    blocks of bounded size, and each block is compared with all documents."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    leaks = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = texts.mapInArrow(_search([r.item_id for r in rows], [words_of(r.text) for r in rows], covered), LEAKS)
        leaks = found if leaks is None else leaks.unionByName(found)
    return leaks


def _search(ids: list[int], words: list[np.ndarray], covered: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(ids, words)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                for item, size, tiles in items.in_document(words_of(text.as_py()), covered):
                    coverage = sum(length for *_, length in tiles) / size
                    if coverage >= covered:
                        rows.append({"doc_id": doc.as_py(), "item_id": item, "coverage": coverage,
                                     "tiles": [dict(zip(("doc_word", "item_word", "words"), t, strict=True))
                                               for t in tiles]})
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
    return search


SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(
    pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])))])
