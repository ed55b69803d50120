import os
from pathlib import Path

import pytest

from tests.helpers import read_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark):
    return make_documents(spark, [])
