"""Token ids of whole texts, and texts from token ids.

Texts are cut where a rolling hash of the last 32 bytes is small, so a passage that stands
in several documents is cut at the same places in each of them. A worker process merges
each such chunk once and remembers its ids for the next documents.

Tokens at the ends of a chunk depend on its neighbours. Therefore each join between two
chunks is encoded again, from the last place before it to the first place behind it where
a token surely ends: a space behind a visible character. Up to the one place and from the
other on, the ids agree with those of the whole text, whatever stands on the other side.
A chunk without such a place becomes part of the text that is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.shingles import mix
from roadflow.llm.tokens import word_ids

CHUNK = 512              # mean length of a chunk in bytes
REMEMBERED = 32_768      # chunks per worker process, about 2 KB each
LONGEST_REMEMBERED = 8 * CHUNK
BATCH_BYTES = 1 << 24    # of ids or text in one Arrow batch

_MIXED_BYTES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where the content says that a chunk ends."""
    rolling = _MIXED_BYTES[data]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    return np.flatnonzero(rolling < 2**32 // CHUNK) + 1


def parts(text: bytes) -> Iterator[bytes]:
    """The text in turns of a chunk without its uncertain ends and a join between chunks.
    The ids of all parts together are those of the text."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= CHUNK:
        yield text
        return
    visible = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    sure = np.concatenate([[0], np.flatnonzero(visible & (data[1:] == 0x20)) + 1, [len(data)]])
    found = cuts(data)
    before = sure[np.searchsorted(sure, found, "right") - 1]
    behind = sure[np.searchsorted(sure, found, "left")]
    ends = np.unique(np.concatenate([[0], before, behind, [len(data)]])).tolist()
    for start, end in zip(ends, ends[1:], strict=False):
        yield text[start:end]


@lru_cache(maxsize=2)
def chunk_encoder(path: str):
    """The process's function from UTF-8 bytes to ids, four bytes each."""
    encode = word_ids(path).encode

    def fresh(part: bytes) -> bytes:
        return encode(part.decode("utf-8", "replace"))

    remembered = lru_cache(maxsize=REMEMBERED)(fresh)
    return lambda text: b"".join([(remembered if len(part) <= LONGEST_REMEMBERED else fresh)(part)
                                  for part in parts(text)])


def _batches(rows: Iterator[list], kinds: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size. The last value of a row is its largest."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[-1]) + 64
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*waiting, strict=True), kinds)), names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*waiting, strict=True), kinds)), names)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids of each row's whole text: binary, four bytes an id, little-endian.

    doc_id is a long and tokenizer the path of a byte-level tokenizer JSON file that every
    executor has. A null or empty text has no ids. Repeated rows give repeated results, and
    other columns are ignored. Nothing is shuffled."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = chunk_encoder(tokenizer)
        return _batches(([doc.as_py(), ids(text.as_py())] for batch in batches for doc, text in zip(*batch, strict=True)),
                        [pa.int64(), pa.binary()], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary"))
            .mapInArrow(encode, "doc_id long, ids binary"))


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and text of rows as encode_texts returns them. Added tokens are written
    out. Ids that end within a character give a replacement character there, null ids an
    empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_ids(tokenizer).pieces

        def text(ids: bytes) -> str:
            return b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")

        return _batches(([doc.as_py(), ids.as_py(), text(ids.as_py() or b"")]
                         for batch in batches for doc, ids in zip(*batch, strict=True)),
                        [pa.int64(), pa.binary(), pa.string()], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
