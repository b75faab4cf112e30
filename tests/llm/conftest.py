import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, kept string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a document table from ``{doc_id: text}``, with two more columns whose names operators also use."""

    def make(texts, langs=None):
        rows = [(i, t, (langs or {}).get(i), f"src{i % 3}", None if t is None else len(t), 1, "x") for i, t in texts.items()]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
