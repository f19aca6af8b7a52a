"""Word shingles of texts as 64-bit hashes, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WORDS = 5

# Odd constants that give each place in a shingle its own weight.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words of a UTF-8 text, A-Z in lower case.

    Words end at ASCII white space. A shorter text is one shingle; a text without
    words has none."""
    words = word_hashes((text or b"").lower().split())
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    sums = np.full(n, len(words) if len(words) < WORDS else 0, np.uint64)
    for place in range(min(WORDS, len(words))):
        sums += words[place:place + n] * _PLACES[place]
    return np.unique(mix(sums))
