"""Packing of tokenized examples into fixed-length training sequences.

Each example is a vector of demands (tokens, segments, loss-bearing tokens) and
each sequence a bin with a limit on all three. The next example is the one whose
demands point most in the direction of what the bin has left: the greatest dot
product of both vectors, each scaled by the limits. When nothing fits whole, the
best match is cut to fill the bin, so sequences come out full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tokens import word_ids

END_OF_TEXT = b"\0\0\0\0"
WAITING = 256  # examples to choose from; bounds a task's memory

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, loss_tokens long, ids array<int>")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""
    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Packer:
    """Packs a stream of examples, holding at most WAITING of them.

    doc, ids: key and token bytes of each waiting example; done, size, free:
    tokens placed, tokens in all, and leading tokens that bear no loss."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.scale = 1 / np.array([limits.tokens, limits.segments, max(limits.loss_tokens, 1)], float)
        self.doc = np.zeros(WAITING, np.int64)
        self.ids: list[bytes] = [b""] * WAITING
        self.done, self.size, self.free = (np.zeros(WAITING, np.int64) for _ in range(3))
        self.count = 0
        self.open_bin(limits.tokens)

    def open_bin(self, tokens: int) -> None:
        self.left = np.array([tokens, self.limits.segments, self.limits.loss_tokens], np.int64)
        self.offset = 0

    def close_bin(self, tokens: int) -> None:
        self.sequence += 1
        self.open_bin(tokens)

    def add(self, doc: int, ids: bytes, free: int) -> Iterator[tuple]:
        while self.count == WAITING:
            yield from self.place()
        n = self.count
        self.doc[n], self.ids[n], self.done[n], self.size[n], self.free[n] = doc, ids, 0, len(ids) // 4, free
        self.count += 1

    def place(self) -> Iterator[tuple]:
        """Puts one piece into the open sequence, or closes it if nothing can go in."""
        n = self.count
        tokens = self.size[:n] - self.done[:n]
        free = np.maximum(self.free[:n] - self.done[:n], 0)
        demands = np.stack([tokens, np.ones_like(tokens), tokens - free])
        match = (self.left * self.scale**2) @ demands
        whole = (demands <= self.left[:, None]).all(axis=0)
        if whole.any():
            best = int(np.where(whole, match, -1).argmax())
            length = int(tokens[best])
        else:
            room = np.minimum(self.left[0], np.minimum(tokens, free + self.left[2]))
            best = int(np.where(room > 0, match, -1).argmax())
            length = int(room[best]) if self.left[1] else 0
        if length == 0:
            self.close_bin(self.limits.tokens)
            return
        start, loss = int(self.done[best]), max(0, length - int(free[best]))
        ids = self.ids[best][4 * start:4 * (start + length)]
        yield (int(self.doc[best]), start, length, zlib.crc32(ids), int(self.size[best]), self.sequence,
               self.offset, loss, ids)
        self.done[best] += length
        self.offset += length
        self.left -= (length, 1, loss)
        if self.done[best] == self.size[best]:
            self.count = last = n - 1
            for values in (self.doc, self.ids, self.done, self.size, self.free):
                values[best] = values[last]
            self.ids[last] = b""
        if self.left[0] == 0:
            self.close_bin(self.limits.tokens)

    def finish(self) -> Iterator[tuple]:
        """Places the rest. What no longer fills a sequence goes into ones whose
        lengths are powers of two, which need no padding."""
        while self.count:
            if self.offset == 0:
                rest = int((self.size[:self.count] - self.done[:self.count]).sum())
                self.open_bin(min(self.limits.tokens, 1 << (rest.bit_length() - 1)))
            elif self.left[0] + self.offset == self.limits.tokens:
                rest = int((self.size[:self.count] - self.done[:self.count]).sum())
                if rest < self.left[0]:
                    whole = 1 << ((self.offset + rest).bit_length() - 1)
                    if whole > self.offset:
                        self.left[0] = whole - self.offset
            yield from self.place()


def _batch(pieces: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*pieces, strict=True))
    arrays = [pa.array(column, pa.int64()) for column in columns[:8]]
    names = [field.split()[0] for field in PIECES.split(", ")]
    if with_ids:
        ends = np.cumsum([0, *columns[2]]).astype(np.int32)
        arrays.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(columns[8]), "<i4")))
    return pa.RecordBatch.from_arrays(arrays, names[:len(arrays)])


def pack_texts(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None,
               with_ids: bool = True) -> DataFrame:
    """Pieces of all texts, dealt into sequences within the limits.

    docs has doc_id and text; prompt names a column whose tokens come first and
    bear no loss. tokenizer is the path of a byte-level tokenizer JSON file that
    every executor has. An example's tokens are those of prompt and text, then id 0.
    Every token lies in exactly one piece; start counts the example's tokens before
    it and offset is its place in the sequence. Null texts count as empty, and rows
    that share a doc_id are packed one by one. Each partition packs its own rows, so
    nothing is shuffled, and a recomputed partition gives the same pieces."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(prompt) if prompt else F.lit(None), F.lit("")).alias("prompt"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).of
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        pieces: list[tuple] = []
        for batch in batches:
            for doc, first, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                head = encode(first.as_py())
                pieces += packer.add(doc.as_py(), head + encode(text.as_py()) + END_OF_TEXT, len(head) // 4)
                if len(pieces) >= 4096:
                    yield _batch(pieces, with_ids)
                    pieces = []
        pieces += packer.finish()
        if pieces:
            yield _batch(pieces, with_ids)

    return rows.mapInArrow(pack, PIECES if with_ids else PIECES.rpartition(", ")[0])
