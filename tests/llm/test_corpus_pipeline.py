"""The whole pipeline over stored tables, with the effect of each stage."""

import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect_on_stored_tables(spark, data_root, scratch, tokenizer):
    stored = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
              for name in ("documents", "labels", "benchmark")}
    item = stored["benchmark"].orderBy(F.length("text").desc()).first().text
    good = (stored["documents"].join(stored["labels"].where("quality = 1"), "doc_id")
            .where("length(text) > 600 AND text NOT LIKE '%=%'").orderBy("doc_id").limit(4).collect())
    # Made up for the test: a copy, a benchmark passage and a credential.
    planted = [(900_000, good[0].text), (900_001, good[1].text + " " + item),
               (900_002, good[2].text[::-1] + " password = Xk29fPq81LmZ0aB7 " + good[3].text[::-1]), (900_003, None)]
    columns = stored["documents"].columns
    more = spark.createDataFrame([(doc, text, "en", "web", len(text or "")) for doc, text in planted],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stored["documents"] = stored["documents"].unionByName(more.select(columns))
    for name, table in stored.items():
        table.write.parquet(f"{scratch}/tables/{name}.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/tables/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, f"{scratch}/tables").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    poor = {row.doc_id for row in stored["labels"].where("quality = 0").collect()}
    assert len(poor & kept["quality"].keys()) < 0.1 * len(poor)
    assert good[0].doc_id in kept["near copies"] and 900_000 not in kept["near copies"]
    assert 900_001 not in kept["benchmarks"]
    masked = [doc for doc, text in kept["secrets"].items() if "[secret]" in (text or "")]
    assert all("Xk29fPq81LmZ0aB7" not in (text or "") for text in kept["secrets"].values())
    assert masked and kept["secrets"].keys() == kept["benchmarks"].keys()

    pieces = corpus_pipeline.run(spark, f"{scratch}/tables").collect()
    assert {piece.doc_id for piece in pieces} == kept["secrets"].keys()
    plain = Tokenizer.from_file(tokenizer)
    for doc in masked:
        ids = [i for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start) for i in p.ids]
        assert ids == plain.encode(kept["secrets"][doc], add_special_tokens=False).ids + [0]
        assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces if p.doc_id == doc)
