"""Turns stored documents into training sequences.

Rejects poor texts, keeps one document of each group of near-duplicates, drops documents
that hold benchmark items, masks secrets and packs the rest into token sequences. Each
stage is written to the shared folder before the next one reads it, so a lost executor
costs one stage's tasks at most.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.jobs import tokenizer_file
from roadflow.llm.near_copies import near_copies
from roadflow.llm.packing import pack_texts
from roadflow.llm.quality import score_quality
from roadflow.llm.secrets import redact
from roadflow.llm.tiling import find_leaks
from roadflow.session import fresh_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that score as poor quality."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _without(docs, score_quality(docs, labels).where("predicted = 0"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document of least id of each group whose texts overlap by 0.8 or more."""
    return _without(docs, near_copies(docs, overlap=0.8).where("NOT kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold most of a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences."""
    return pack_texts(docs, tokenizer_file())


STAGES = [("quality", good_quality), ("near copies", without_near_copies), ("benchmarks", without_benchmarks),
          ("secrets", without_secrets), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies STAGES to the documents. The result reads the written output of the last
    stage but one, in a folder of this run under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, tables_dir)
