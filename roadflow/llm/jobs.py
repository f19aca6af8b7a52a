"""Corpus jobs over a folder of stored tables, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.collocations import collocations
from roadflow.llm.encoding import decode_texts, encode_texts
from roadflow.llm.extraction import extract_pages
from roadflow.llm.licenses import license_report
from roadflow.llm.near_copies import near_copies
from roadflow.llm.packing import pack_texts
from roadflow.llm.passages import remove_repeats
from roadflow.llm.quality import score_quality
from roadflow.llm.rollups import TokenTotals, count_tokens, inserted
from roadflow.llm.secrets import secret_report
from roadflow.llm.tiling import find_leaks
from roadflow.llm.topk import top_products
from roadflow.session import fresh_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences."""
    return pack_texts(_table(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False)


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return near_copies(_table(spark, tables_dir, "documents"), overlap=0.85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the places of their parts."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in each document."""
    return secret_report(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of each document."""
    return license_report(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_pages(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth stored vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of a new collection after its first batch, all documents."""
    totals = TokenTotals(spark, fresh_dir(spark, "token-totals"))
    counts = count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file(), "byte_bpe_50k")
    totals.commit("documents", inserted(counts))
    return totals.read()


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    cut = remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of each language whose words attract each other most."""
    return collocations(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text that they
    decode to."""
    encoded = encode_texts(_table(spark, tables_dir, "documents"), tokenizer_file())
    return decode_texts(encoded, tokenizer_file()).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
