import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def text_table(spark):
    """Builds a documents table from (doc_id, text) rows, with a further column
    whose name operators also use."""

    def build(rows):
        return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_words string")

    return build


@pytest.fixture(scope="session")
def small_docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
