"""Groups spelling variants of words that differ by one letter.

A word is a point that counts its letters. One changed letter adds one to a count and takes
one from another; an inserted or deleted letter changes one count by one. So only points
next to a word's own can be its variants. K-d trees, one for each word length, find them:
a search enters a branch only if the letter changes that are left reach into its box. Words
of equal length are searched with one letter more and one less, those of the next lengths
with one of both. The order of the letters then decides.

The upper parts of the trees divide all words into cells that one task can hold. They are
fitted to a sample, but every word belongs to a cell. A word is looked up in its own cell
and in each that a search enters from above; there the lower part of the tree is built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_checkpoint_dir

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
COUNTS = 32              # letters beyond a-z share the last six counts
CELL = 16_384            # words in a cell, about
SAMPLED = 32             # words of the sample in a cell
SAMPLE_LIMIT = 1_000_000
LEAF = 16                # words in a leaf within a cell
SEARCHES = 1_024         # at once; each has hundreds of candidates
COUNTED_WORDS = 500_000  # distinct words that a task holds before it passes their counts on

_COLUMN = np.arange(256) % 6 + 26
_COLUMN[ord("a"):ord("z") + 1] = np.arange(26)

UNSPENT, SPENT = -1, -2
VARIANTS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("form", pa.string()),
                      ("form_n", pa.int64())])


def letters_of(words: list[bytes]) -> np.ndarray:
    """A row of Latin-1 codes for each of some words of equal length."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    places = _COLUMN[letters] + COUNTS * np.arange(len(letters))[:, None]
    counts = np.bincount(places.ravel(), minlength=COUNTS * len(letters))
    return np.minimum(counts, 250).astype(np.int16).reshape(-1, COUNTS)


@dataclass(frozen=True)
class Tree:
    """Nodes by number: the count a node looks at, the greatest value on its left side, and
    the numbers of both children. axis is -1 at a leaf, whose left then is the leaf's number."""
    axis: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> tuple[Tree, list[np.ndarray]]:
        """The tree of some points and the rows in each leaf. Equal points share a leaf."""
        nodes, leaves, waiting = [[-1, 0, 0, 0]], [], [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            inside = points[rows]
            axis = int(inside.var(axis=0).argmax()) if len(rows) > leaf_size else 0
            values = inside[:, axis]
            if len(rows) <= leaf_size or values.min() == values.max():
                nodes[node][2] = len(leaves)
                leaves.append(rows)
                continue
            middle = int(np.partition(values, len(rows) // 2)[len(rows) // 2])
            below = middle - 1
            even = np.abs([(values <= t).mean() - 0.5 for t in (below, middle)])
            limit = below if even[0] <= even[1] else middle
            nodes[node] = [axis, limit, len(nodes), len(nodes) + 1]
            nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
            waiting += [(len(nodes) - 2, rows[values <= limit]), (len(nodes) - 1, rows[values > limit])]
        return cls(*np.array(nodes).T), leaves

    def near(self, points: np.ndarray, more: bool, fewer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's row and a leaf whose box the point reaches with at most one
        letter more and one fewer, as far as allowed."""
        row = np.arange(len(points))
        node = np.zeros_like(row)
        added = np.full_like(row, UNSPENT if more else SPENT)
        taken = np.full_like(row, UNSPENT if fewer else SPENT)
        rows, leaves = [], []
        while len(row):
            axis = self.axis[node]
            at_leaf = axis < 0
            rows.append(row[at_leaf])
            leaves.append(self.left[node[at_leaf]])
            row, node, added, taken, axis = (values[~at_leaf] for values in (row, node, added, taken, axis))
            count = points[row, axis] + (added == axis) - (taken == axis)
            limit, left, right = self.limit[node], self.left[node], self.right[node]
            up = (count == limit) & (added == UNSPENT) & (taken != axis)
            down = (count == limit + 1) & (taken == UNSPENT) & (added != axis)
            node = np.concatenate([np.where(count > limit, right, left), right[up], left[down]])
            row = np.concatenate([row, row[up], row[down]])
            added, taken = (np.concatenate([added, axis[up], added[down]]),
                            np.concatenate([taken, taken[up], axis[down]]))
        return np.concatenate(rows), np.concatenate(leaves)


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced or one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]


def _cell_variants(table: pa.Table) -> pa.Table:
    """Looks all words of a cell up among the cell's own. Words are sorted so that a word's
    form is the first of its variants. Own words are always returned, others with variants."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words = np.array([word.encode("latin-1") for word in table["word"].to_pylist()], object)
    n, own = table["n"].to_numpy(), table["own"].to_numpy()
    members = np.flatnonzero(own)
    if not len(members):
        return VARIANTS.empty_table()
    letters = letters_of(list(words[members]))
    tree, leaves = Tree.fit(letter_counts(letters), LEAF)
    sizes = np.array([len(leaf) for leaf in leaves])
    ends, grouped = np.cumsum(sizes), np.concatenate(leaves)
    near, first = np.zeros(len(words), np.int64), np.full(len(words), len(members))
    lengths = np.array([len(word) for word in words])
    for change in (-1, 0, 1):
        asked = np.flatnonzero(lengths == letters.shape[1] + change)
        for start in range(0, len(asked), SEARCHES):
            part = asked[start:start + SEARCHES]
            looked_up = letters_of(list(words[part]))
            row, leaf = tree.near(letter_counts(looked_up), more=change <= 0, fewer=change >= 0)
            size = sizes[leaf]
            row = np.repeat(row, size)
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            member = grouped[np.repeat(ends[leaf] - size, size) + place]
            found = one_apart(looked_up[row], letters[member])
            row, member = part[row[found]], member[found]
            near += np.bincount(row, minlength=len(words))
            np.minimum.at(first, row, member)
    kept = np.flatnonzero(own | (near > 0))
    form = [members[at] if at < len(members) else None for at in first[kept].tolist()]
    return pa.table([
        [words[at].decode("latin-1") for at in kept], n[kept], near[kept],
        [None if at is None else words[at].decode("latin-1") for at in form],
        [None if at is None else int(n[at]) for at in form]], schema=VARIANTS)


def _upper_trees(words: DataFrame, total: int) -> dict[int, tuple[Tree, int]]:
    """For each word length, the upper part of its tree and the number of its first cell.
    The sample grows with the words up to SAMPLE_LIMIT."""
    size = min(SAMPLE_LIMIT, SAMPLED * (total // CELL + 1))
    by_length: dict[int, list[bytes]] = {}
    for word, in words.select("word").orderBy(F.xxhash64("word"), "word").limit(size).collect():
        by_length.setdefault(len(word), []).append(word.encode("latin-1"))
    trees, cells = {}, 0
    for length, sample in sorted(by_length.items()):
        tree, leaves = Tree.fit(letter_counts(letters_of(sample)), SAMPLED)
        trees[length] = tree, cells
        cells += len(leaves)
    return trees


def _to_cells(trees: dict[int, tuple[Tree, int]]):
    """Deals words to cells. A length that the sample lacks is one cell, numbered below 0."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array([word.encode("latin-1") for word in batch.column(0).to_pylist()], object)
            lengths = np.array([len(word) for word in words])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(letters_of(list(words[rows])))
                for change in (-1, 0, 1):
                    if length + change in trees:
                        tree, start = trees[length + change]
                        row, leaf = tree.near(points, more=change >= 0, fewer=change <= 0)
                        own, cell = np.zeros(len(row), bool), leaf + start
                        if change == 0:
                            itself, home = tree.near(points, more=False, fewer=False)
                            own = leaf == home[np.argsort(itself)][row]
                    else:
                        row = np.arange(len(rows))
                        own, cell = np.full(len(row), change == 0), np.full(len(row), -1 - length - change)
                    for at in range(0, len(row), 1 << 16):
                        some = slice(at, at + (1 << 16))
                        chosen = pa.array(rows[row[some]])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cell[some]), batch.column(0).take(chosen), batch.column(1).take(chosen),
                             pa.array(own[some])], ["cell", "word", "n", "own"])
    return deal


def word_counts(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """word and n, the number of its occurrences, of all runs of letters in the texts with
    at least shortest letters. A-Z count as a-z; null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(word for word in LETTERS.findall(text.as_py().lower().decode()) if len(word) >= shortest)
                if len(counts) >= COUNTED_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Finds for each word the variants that differ by one letter, and the usual form.

    words has distinct words of Latin-1 letters and n, how often each occurs. The form of a
    word is its variant of greatest n, or the first of these in code-point order, if that n
    is at least ratio times (above 1) the word's own; else null. Returns word, form, root (where the forms
    of forms end; the word itself if it has none), n, n_near (number of variants) and
    form_n. Null words are left out, and an empty table gives an empty one."""
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    cells = words.mapInArrow(_to_cells(_upper_trees(words, words.count())), "cell long, word string, n long, own boolean")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    found = (cells.groupBy("cell").applyInArrow(_cell_variants, "word string, n long, n_near long, form string, form_n long")
             .groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = found.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                         F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    return (forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root. Each pass doubles the number of forms followed. n grows by the ratio
    from form to form, so there are few."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")
