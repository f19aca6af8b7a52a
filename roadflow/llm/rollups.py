"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals only add up, so a change is a signed row: an inserted document counts +1 with its
tokens, a deleted one -1, and a revised count is the new one minus the old. Each batch of
changes is summed and stored as a small table under the batch's name. A batch whose name
is already there changes nothing, so a retried job or stream never counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.tokens import word_ids
from roadflow.sources import fs

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens of each row of docs. tokenizer is the path
    of a byte-level vocabulary that every executor has, version its name in the totals. A
    null text has no tokens."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.lit(version), F.coalesce("text", F.lit("")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).of
        for batch in batches:
            tokens = pa.array([len(encode(text.as_py())) // 4 for text in batch.column(4)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], tokens], ["doc_id", *KEYS, "tokens"])

    return rows.mapInArrow(count, "doc_id long, source string, lang string, tokenizer string, tokens long")


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, source, language or tokenizer changed."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch of changes (KEYS, documents, tokens) and tells whether it was new.

        The sums are written to a folder of their own, which then takes the batch's name in
        one step; of two writers of the same batch, the second changes nothing."""
        target = f"{self.folder}/batches/{batch}"
        if fs.exists(self.spark, target):
            return False
        written = f"{self.folder}/unfinished/{batch}-{uuid.uuid4().hex}"
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.coalesce(1).write.parquet(written)
        return fs.move(self.spark, written, target)

    def read(self) -> DataFrame:
        """Totals of all batches. Groups without documents are left out; null sources and
        languages form groups of their own."""
        batches = fs.list_dirs(self.spark, f"{self.folder}/batches")
        paths = [f"{self.folder}/batches/{batch}" for batch in batches]
        rows = self.spark.read.schema(TOTALS).parquet(*paths) if paths else self.spark.createDataFrame([], TOTALS)
        return (rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))
