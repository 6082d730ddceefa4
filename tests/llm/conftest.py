import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture()
def docs_of(spark):
    """Builds a table of documents with an extra column from (doc_id, text) rows."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string")

    return build
