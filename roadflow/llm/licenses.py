"""Finds licence notices in texts with a suffix automaton of licence words.

One automaton holds every run of words of all notices. Reading a text through it gives,
at each word, the longest run that ends there and stands in some notice. Short phrases
are read off directly. Long runs are chained: runs in the order of a notice, with few
words between them, cover a share of that notice even where it was filled in or reworded.

licenses.txt holds the notices: each paragraph below a label in brackets is one, so any
part of a licence is found by itself.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cache
from itertools import pairwise, takewhile
from pkgutil import get_data

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def notices_in(library: str) -> list[tuple[str, str]]:
    """Label and text of each notice of a library."""
    label, notices = "", []
    for line in filter(None, map(str.strip, library.splitlines())):
        if line.startswith("["):
            label = line.strip("[]")
        elif not line.startswith("#"):
            notices.append((label, line))
    return notices


NOTICES = notices_in(get_data(__package__, "licenses.txt").decode())
LONG = 3        # least words of a run that takes part in a chain
GAP = 8         # most words between runs of a chain, in text and notice
COVERED = 0.7   # least share of a notice's words in a chain

# Digits, letters in lower case and all bytes of other characters make words.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


class Automaton:
    """Suffix automaton of word sequences, joined with a word of its own after each."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[int]] = [set()]
        self.owner: list[tuple[int, int]] = []  # sequence and place of each joined word
        last = 0
        for n, words in enumerate(sequences):
            for place, word in enumerate([*words, n]):
                last = self._add(word, last)
                self.ends[last].add(len(self.owner))
                self.owner.append((n, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.pairs = {pair for words in sequences for pair in pairwise(words)}

    def _state(self, after: dict, link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _add(self, word, last: int) -> int:
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            if self.length[old] > self.length[last] + 1:
                copy = self._state(dict(self.next[old]), self.link[old], self.length[last] + 1)
                while last >= 0 and self.next[last].get(word) == old:
                    self.next[last][word] = copy
                    last = self.link[last]
                self.link[old] = copy
                old = copy
            self.link[new] = old
        return new

    def read(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """State and length of the longest known run that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


@cache
def _library() -> tuple[Automaton, dict[int, tuple[str, int]], list[int]]:
    """The automaton, label and length of the phrase whose words reach each state, and the
    words of each notice."""
    notices = [words_of(text.encode()) for _, text in NOTICES]
    phrases = [phrase.encode().split() for phrase in PHRASES]
    automaton = Automaton(notices + phrases)
    reached = {}
    for words, label in zip(phrases, PHRASES.values(), strict=True):
        *_, (state, _) = automaton.read(words)
        reached[state] = label, len(words)
    return automaton, reached, [len(words) for words in notices]


def scan(words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
    """Phrases (label, first word) and notices (label, first word, end, covered share)."""
    automaton, reached, sizes = _library()
    # Phrases and runs have two words or more, so only stretches of known pairs are read.
    known = np.fromiter(map(automaton.pairs.__contains__, pairwise(words)), bool, max(len(words) - 1, 0))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
    phrases, runs = [], []
    for start, end in edges.reshape(-1, 2).tolist():
        states = list(automaton.read(words[start:end + 1]))
        for n, (state, length) in enumerate(states):
            at, suffix = start + n, state
            while suffix:  # the phrase may be a shorter suffix of the run
                if suffix in reached and length >= reached[suffix][1]:
                    phrases.append((reached[suffix][0], at + 1 - reached[suffix][1]))
                suffix = automaton.link[suffix]
            if length >= LONG and (n + 1 == len(states) or states[n + 1][1] <= length):
                runs += [(at + 1 - length, length, *automaton.owner[end]) for end in automaton.ends[state]]
    return phrases, _apart(list(_chains(runs, sizes)))


def _apart(notices: list[tuple[str, int, int, float, int]]) -> list[tuple[str, int, int, float]]:
    """Of notices that overlap, the one with most words in the text: many licences differ
    from another one by a word or two."""
    kept: list[tuple[int, int, str, float]] = []
    for label, first, end, share, _ in sorted(notices, key=lambda notice: (-notice[4], -notice[3], notice)):
        at = bisect(kept, (first, end))
        if (not at or kept[at - 1][1] <= first) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (first, end, label, share))
    return [(label, first, end, share) for first, end, label, share in kept]


def _chains(runs: list[tuple[int, int, int, int]], sizes: list[int]) -> Iterator[tuple[str, int, int, float, int]]:
    """Chains of runs (start, length, notice, last place in it) that cover enough of a notice:
    label, first word, end, covered share and words."""
    best: dict[tuple[int, int], tuple[int, int]] = {}  # by notice and first word: covered words and end
    chains: dict[int, list[tuple[int, int, int, int]]] = {}  # by notice: first, end, end in notice, covered
    for start, length, notice, last in sorted(run for run in runs if run[2] < len(sizes)):
        place, before = last + 1 - length, chains.setdefault(notice, [])
        near = takewhile(lambda chain, start=start: chain[1] >= start - GAP - sizes[notice], reversed(before))
        fitting = (chain for chain in near if 0 <= start - chain[1] <= GAP and 0 <= place - chain[2] <= GAP)
        first, *_, covered = max(fitting, key=lambda chain: chain[3], default=(start, 0))
        before.append((first, start + length, last + 1, covered + length))
        best[notice, first] = max(best.get((notice, first), (0, 0)), (covered + length, start + length))
    for (notice, first), (covered, end) in best.items():
        if covered >= COVERED * sizes[notice]:
            yield NOTICES[notice][0], first, end, covered / sizes[notice], covered


FOUND = ("doc_id long, n_words long, phrases array<struct<label:string,word:long>>, "
         "notices array<struct<label:string,word:long,end:long,covered:double>>")
SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("end", pa.int64()),
                                    ("covered", pa.float64())])))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            words = words_of(text.as_py())
            phrases, notices = scan(words)
            rows.append({"n_words": len(words), "phrases": [{"label": a, "word": b} for a, b in phrases],
                         "notices": [{"label": a, "word": b, "end": c, "covered": d} for a, b, c, d in notices]})
        found = pa.RecordBatch.from_pylist(rows, pa.schema(list(SCHEMA)[1:]))
        yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], schema=SCHEMA)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Words, phrases and notices of each row of docs (doc_id, text).

    A word is a run of digits, letters and characters outside ASCII; words count from 0.
    phrases lists every place of PHRASES, notices the spans that cover enough of one of
    NOTICES. A null text is empty; repeated rows give repeated results."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_scan, FOUND)


def license_report(docs: DataFrame) -> DataFrame:
    """Labels of each document, places of the phrases, and a score: 1 with a phrase, else
    the greatest share of a notice that was found."""
    found = find_licenses(docs)
    by_phrase, by_notice, places = F.col("phrases.label"), F.col("notices.label"), F.col("phrases.word")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(by_phrase).alias("base_labels"),
        joined(F.concat(by_phrase, by_notice)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))
