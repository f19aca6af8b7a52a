"""Word sequences that stand together more often than by chance.

Each task indexes its share of the texts in blocks of bounded size: the suffixes of the
word sequence in order, and the word before each of them (its Burrows-Wheeler transform).
All occurrences of a phrase are then one interval of the order. Sorting the preceding words
moves every occurrence to where the phrase with that word in front stands, so one step
extends all phrases of a length to the left at once. A phrase of three or more words is
also the right extension of the one without its last word. Counts are summed over blocks.

Only phrases whose parts are all frequent can be frequent. Earlier passes find the frequent
words, pairs and triples by their hashes and pass them on as bit filters of fixed size. A
filter may let rare phrases through, which costs time but changes no result: the last pass
counts the phrases themselves.

Tasks exchange few rows with long arrays: each has what one block counted in one range of
hashes. A pair or triple takes about four bytes that way, a fraction of a row of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm.shingles import mix
from roadflow.session import ensure_checkpoint_dir

BLOCK_BYTES = 1 << 24     # of text that is indexed at once
FILTER_BITS = 1 << 26     # 8 MB a filter
LEAST_RANGES = 256        # of hashes, each counted in one task
RANGE_BYTES = 1 << 24     # of all texts for each range, if that makes more ranges
HELD = 1 << 20            # phrases that a task holds before it passes them on
HASHED = 3                # words of the longest phrases that a filter knows

# A-Z become lower case, tabs spaces, and all signs that end a piece line ends.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
END, NOTHING = 0, 1       # numbers of the end of a piece and of the gap between two spaces


class Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """The word sequence of texts in one language. words has the bytes of each number."""

    def __init__(self, lang: str, texts: list[bytes]):
        numbers = Numbers({b"\n": END, b"": NOTHING})

        def numbered(text: bytes) -> np.ndarray:
            tokens = (text.translate(_FOLD).replace(b"\n", b" \n ") + b" \n").split(b" ")
            found = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
            return found[found != NOTHING]

        self.lang, self.sequence = lang, np.concatenate([numbered(text) for text in texts])
        self.words = list(numbers)

    def hashes(self) -> np.ndarray:
        """Of each word with its language."""
        seed = xxh64_intdigest(self.lang.encode(), 42)
        return np.fromiter((xxh64_intdigest(word, seed) for word in self.words), np.uint64, len(self.words))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            waiting[lang].append(text)
            size += len(text) + 1
            if size >= BLOCK_BYTES:
                while waiting:
                    yield Block(*waiting.popitem())
                size = 0
    while waiting:
        yield Block(*waiting.popitem())


def _among(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """Bits that are set where a key of the table falls, the lower half of a hash."""
    slot = F.col("key").cast("long").bitwiseAND(FILTER_BITS - 1)
    filled = (hashes.groupBy(F.shiftright(slot, 15).alias("part"))
              .agg(F.bitmap_construct_agg(slot.bitwiseAND(2**15 - 1)).alias("bits")))
    bits = np.zeros((FILTER_BITS >> 15, 2**12), np.uint8)
    for part, found in filled.toLocalIterator():
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def suffix_order(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first depth numbers."""
    rank, sorted_to = sequence.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while sorted_to < depth:
        ahead = np.zeros_like(rank)
        ahead[:-sorted_to] = rank[sorted_to:] if sorted_to < len(rank) else 0
        key = rank * (rank.max() + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(key)
        rank[order] = np.cumsum(_changes(key[order]))
        sorted_to *= 2
    return order


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where sorted keys differ from the ones before."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return changed


def phrases(sequence: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2, where each distinct phrase stands first in suffix order, and
    its number of occurrences. Phrases do not cross END, with which the sequence ends."""
    order = suffix_order(sequence, longest)
    before = sequence[order - 1]
    back = np.argsort(before, kind="stable")    # from each place to that of the suffix one word shorter
    word = before[back]
    interval = np.cumsum(_changes(word))
    whole = word != END
    for length in range(2, longest + 1):
        first = _changes(word, interval[back])
        whole = whole[back] & (word != END)
        starts = np.flatnonzero(first)
        counts = np.diff(np.append(starts, len(first)))
        interval = np.cumsum(first)
        inside = whole[starts]
        yield length, order[starts[inside]], counts[inside]


def likely(sequence: np.ndarray, hashes: np.ndarray, filters: list[np.ndarray],
           longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, where in the sequence a phrase starts that the filters let
    through with all its parts, and the hashes of the phrases at all places. hashes has one
    for each word number. Phrases longer than the filters know only need likely parts."""
    words = whole = hashes[sequence]
    starts = sequence > NOTHING
    for length in range(1, longest + 1):
        if length > 1:
            starts = starts[:-1] & starts[1:]
            whole = mix(whole[:-1] * np.uint64(3) + words[length - 1:])
        if length <= len(filters):
            starts &= _among(filters[length - 1], whole)
        yield starts, whole


def _connected(sequence: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The stretches of the sequence that pairs cover, with END behind each. pairs is true where one starts."""
    joined = np.append(pairs, False)
    covered = joined.copy()
    covered[1:] |= pairs
    last = np.flatnonzero(~joined[covered]) + 1
    return np.insert(sequence[covered], last, END)


def _dealt(lang: str, hashes: np.ndarray, keys: pa.Array, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each range of hashes, with its keys and their counts."""
    order = np.argsort(hashes)
    part = ((hashes[order] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(_changes(part))
    offsets = pa.array(np.append(starts, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, values)
             for values in (keys.take(order), pa.array(counts[order].astype(np.int32)))]
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(starts)), pa.array(part[starts]), *lists],
                                      ["lang", "part", "keys", "counts"])


def _hash_counts(filters: list[np.ndarray], ranges: int):
    """Counts the phrases one word longer than the filters know, by the lower halves of their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            *_, (starts, whole) = likely(block.sequence, block.hashes(), filters, len(filters) + 1)
            found, counts = np.unique(whole[starts], return_counts=True)
            yield _dealt(block.lang, found, pa.array(found.astype(np.uint32).view(np.int32)), counts, ranges)
    return count


def _likely_phrases(block: Block, filters: list[np.ndarray], longest: int) -> Iterator[pa.Table]:
    """Hashes, phrases and counts for each length. All words count as the phrase without words."""
    def table(hashes: np.ndarray, found: list[bytes], counts: np.ndarray) -> pa.Table:
        return pa.table({"hash": hashes, "key": pa.array(found, pa.binary()), "n": counts})

    hashes = block.hashes()
    counts = np.bincount(block.sequence, minlength=len(block.words))
    counts[NOTHING] = counts[NOTHING + 1:].sum()
    known = _among(filters[0], hashes)
    known[[END, NOTHING]] = False, True
    known = np.flatnonzero(known)
    yield table(hashes[known], [block.words[number] for number in known], counts[known])
    *_, (pairs, _) = likely(block.sequence, hashes, filters, 2)
    sequence = _connected(block.sequence, pairs)
    if not len(sequence):
        return
    _, *longer = likely(sequence, hashes, filters, longest)
    for (length, first, counts), (starts, whole) in zip(phrases(sequence, longest), longer, strict=True):
        kept = starts[first]
        first = first[kept]
        words = [block.words[number] for number in sequence[first[:, None] + np.arange(length)].ravel()]
        found = [b" ".join(words[start:start + length]) for start in range(0, len(words), length)]
        yield table(whole[first], found, counts[kept])


def _phrase_counts(filters: list[np.ndarray], longest: int, ranges: int):
    """Counts the likely phrases. A task adds up its blocks, so that it passes on most phrases once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0

        def added() -> Iterator[pa.RecordBatch]:
            while waiting:
                lang, tables = waiting.popitem()
                sums = (pa.concat_tables(tables).group_by(["hash", "key"], use_threads=False)
                        .aggregate([("n", "sum")]))
                yield _dealt(lang, sums["hash"].to_numpy(), sums["key"].combine_chunks(),
                             sums["n_sum"].to_numpy(), ranges)

        for block in _blocks(batches):
            for table in _likely_phrases(block, filters, longest):
                waiting[block.lang].append(table)
                size += len(table)
            if size >= HELD:
                yield from added()
                size = 0
        yield from added()
    return count


def _summed(least: int):
    """Adds up the counts of one range over all blocks and keeps those of at least least."""
    def add(rows: pa.Table) -> pa.Table:
        counts = pa.table({"key": pc.list_flatten(rows["keys"]), "n": pc.list_flatten(rows["counts"])})
        sums = counts.group_by("key", use_threads=False).aggregate([("n", "sum")])
        sums = sums.filter(pc.greater_equal(sums["n_sum"], least))
        return pa.table({"lang": pa.repeat(rows["lang"][0], len(sums)), "key": sums["key"], "n": sums["n_sum"]})
    return add


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases of one to longest words, and the number of words per language.

    The first table has lang, phrase (words joined by spaces), words and n, at least least;
    the second lang and total, of languages with at least least words. A phrase lies within
    a piece of text between signs or line ends."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"),
                                            F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(LEAST_RANGES, size // RANGE_BYTES)

    def frequent(count, key: str) -> DataFrame:
        return (texts.mapInArrow(count, f"lang string, part int, keys array<{key}>, counts array<int>")
                .groupBy("lang", "part").applyInArrow(_summed(least), f"lang string, key {key}, n long"))

    filters = []
    while len(filters) < min(longest, HASHED):
        filters.append(_bit_filter(frequent(_hash_counts(filters, ranges), "int")))
    found = (frequent(_phrase_counts(filters, longest, ranges), "binary")
             .select("lang", F.col("key").cast("string").alias("phrase"), "n").checkpoint())
    size = F.size(F.split("phrase", " ")).alias("words")
    return (found.where("phrase <> ''").select("lang", "phrase", size, "n"),
            found.where("phrase = ''").select("lang", F.col("n").alias("total")))


def _first(words: int | Column) -> Column:
    return F.call_function("substring_index", "phrase", F.lit(" "), words)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    docs has text and lang; a null lang counts as und, null and empty texts have no words,
    repeated rows count each time, and other columns are ignored. A phrase of n words is
    scored at each cut in two: 1000 times its count and the number of all words, over the
    product of the counts of both parts, rounded down. The lowest score counts, and the
    first such cut. Phrases that always stand within the same longer phrase are left out.
    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (of all
    words) and score, for the top phrases by score, a and phrase."""
    counts, totals = phrase_counts(docs, least, longest)
    # A phrase that never occurs without a certain word beside it is as frequent as with it.
    extended = (counts.where("words > 2")
                .select("lang", "n", F.explode(F.array(_first(F.col("words") - 1),
                                                       F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("n").alias("extended")))
    alone = (counts.where("words > 1").join(extended, ["lang", "phrase"], "left")
             .where("extended IS NULL OR extended < n").drop("extended"))
    cut = (alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .select("lang", "phrase", F.col("n").alias("a"), "k", _first(F.col("k")).alias("left"),
                   _first(F.col("k") - F.col("words")).alias("right")))
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(part.withColumnsRenamed({"part": side, "part_n": count}), ["lang", side])
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(15, 0)) AS DECIMAL(38, 0))"
                   " div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = (cut.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("best"))
              .select("lang", "phrase", "best.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))
