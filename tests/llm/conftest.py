import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, spans string, group int, at int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) rows, with columns whose names operators also use."""
    def build(rows):
        return spark.createDataFrame([(doc, text, "en", "s", "x", 1, 2) for doc, text in rows], COLUMNS)
    return build


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
