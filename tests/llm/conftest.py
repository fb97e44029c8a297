import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pagetide.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in sample_rows]


@pytest.fixture(scope="session")
def sample_quality(sample_dir) -> dict[int, int]:
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.fixture(scope="session")
def odd_docs(spark):
    null_columns = "cast(NULL AS string) AS source", "cast(NULL AS bigint) AS n_chars"
    return with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS).selectExpr("*", *null_columns)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
