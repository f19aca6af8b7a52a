"""Token ids of texts, for use inside Spark tasks."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np

# How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words remembered per Python process (about 200 bytes each). Frequent words come
# early, so once full, the memory is kept and further words are encoded each time.
REMEMBERED_WORDS = 1_000_000

_ADJACENT_SPACES = re.compile(r"\s\s")
_LONG_SPACE = re.compile(r"\s{10000}")


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 bytes as themselves, the others from U+0100 upwards."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + n): b for n, b in enumerate(moved)}


class WordIds(dict):
    """Remembers the ids of each space-led word as little-endian 32-bit bytes.

    Words repeat, so most of a text is looked up instead of merged anew. A word
    starts at a single space between non-space characters, where the split
    pattern always ends a piece; so the ids equal those of the whole text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.thorough = Tokenizer.from_file(path)
        to_byte = _printable_bytes()
        self.ranks = {bytes(map(to_byte.__getitem__, word)): rank for word, rank in vocabulary.items()
                      if word not in self.added}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        found = {**{rank: piece for piece, rank in self.ranks.items()},
                 **{rank: token.encode() for token, rank in self.added.items()}}
        return [found.get(rank, b"") for rank in range(max(found) + 1)]

    def encode(self, text: str) -> bytes:
        """All ids of a text, merged anew. The faster encoder knows no added tokens and
        fails on very long white space; such texts go to the slower one."""
        if any(token in text for token in self.added) or _LONG_SPACE.search(text):
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.encode(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found

    def of(self, text: str) -> bytes:
        """All ids of a text, four bytes each."""
        if _ADJACENT_SPACES.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    """The process's ids of the byte-level vocabulary in a tokenizer JSON file."""
    return WordIds(path)
