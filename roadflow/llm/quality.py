"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root becomes a rule, a
conjunction of thresholds on statistics. A logistic regression with a lasso penalty keeps
few rules and weighs them, and the result is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import ensure_checkpoint_dir

TRAINING_ROWS = 40_000  # labelled documents used for fitting, drawn by a hash of their id
TREES, DEPTH = 16, 3
PENALTY = 0.001

CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*|!<>{}[]=+^~_\\/@",
           "marks": b".,;:?", "lines": b"\n"}
STATISTICS = ("log_chars", "word_length", *CLASSES, "variety", "repeats", "short")


def statistics_of(text: bytes) -> list[float]:
    """STATISTICS of a whole UTF-8 text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(counts.sum() - counts[0x80:0xC0].sum())  # continuation bytes start no character
    words = text.split()
    kinds, n = set(words), max(len(words), 1)
    shares = (counts[list(members)].sum() / max(chars, 1) for members in CLASSES.values())
    # The number of distinct words grows about with the power 0.8 of a text's length.
    return [np.log1p(chars), chars / n, *shares, len(kinds) / n**0.8, sum(map(eq, words, words[1:])) / n,
            sum(len(word) <= 3 for word in kinds) / max(len(kinds), 1)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics_of(text.as_py()) for text in batch.column(1)], float).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics that rules may use. A null text counts as empty."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(_measure, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


Rule = frozenset[tuple[str, str, float]]  # thresholds: (statistic, "<=" or ">", value)


def tree_rules(node, path: Rule = frozenset()) -> set[Rule]:
    """The path to every node below a node of a fitted tree."""
    if node.subtreeDepth() == 0:
        return set()
    name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
    below, above = path | {(name, "<=", threshold)}, path | {(name, ">", threshold)}
    return {below, above} | tree_rules(node.leftChild(), below) | tree_rules(node.rightChild(), above)


def holds(rule: Rule) -> Column:
    tests = (F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in sorted(rule))
    return reduce(Column.__and__, tests).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; score() is the probability of good quality."""
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        parts = [F.lit(weight) * holds(rule) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.intercept))))


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fits rules on rows with the statistics and quality (0 or 1). With labels of one
    kind only, or none, every text gets the same score: 1, 0 or 0.5."""
    rows = labelled.select(array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS,
                           F.col("quality").cast("double").alias("label")).coalesce(4).checkpoint()
    kinds = [row.label for row in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble({0.0: -40.0, 1.0: 40.0}[kinds[0]] if kinds else 0.0, {})
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=7).fit(rows)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode")) for tree in forest.trees)), key=sorted)
    fires = rows.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features")).checkpoint()
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=30).fit(fires)
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if w}
    return RuleEnsemble(float(model.intercept), weights)


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of docs (doc_id, text).

    labels has doc_id and quality; rows without either are ignored, and of repeated ids
    the lowest label counts. Rules are fitted on at most about TRAINING_ROWS labelled
    documents that are not held out. Scores use the statistics of the text alone, so
    empty and null texts get one too."""
    ensure_checkpoint_dir(docs.sparkSession)
    measured = text_statistics(docs).withColumn("held_out", held_out()).checkpoint()
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")).where(~held_out()))
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rules = fit_rules(measured.join(sample, "doc_id"))
    return (measured.select("doc_id", "held_out", rules.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
