import os

import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, frame, make_edge_case_corpus


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_corpus()


@pytest.fixture(scope="session")
def odd_folder(spark, odd_rows, tmp_path_factory):
    """Return a data directory of edge-case documents, with extra columns that collide with internal column names."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    docs = frame(spark, odd_rows).withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


@pytest.fixture(scope="session")
def odd_docs(spark, odd_folder):
    return spark.read.parquet(f"{odd_folder}/documents.parquet")


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    frame(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text into reference token ids with the `tokenizers` library."""
    tokenizer_cache = {}

    def encode(name, text):
        if name not in tokenizer_cache:
            tokenizer_cache[name] = tokenizers.Tokenizer.from_file(
                os.path.join(os.environ["TOKENIZER_DIR"], name)
            )
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
