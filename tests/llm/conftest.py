"""Fixtures for edge-case and empty DataFrames, and reference token IDs from the tokenizer library."""

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.reports import TRAINING_TOKENIZER
from tallyhouse.llm.tokenizer_files import tokenizer_path
from tallyhouse.session import shuffle_partitions
from tests.llm.corpus import SCHEMA, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with shuffle_partitions(spark, 3):
        yield


@pytest.fixture(scope="session")
def odd_docs(frame):
    return frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(EDGE_CASE_SCHEMA, [])


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a multi-partition DataFrame of texts, with IDs starting at 0."""
    return lambda texts: frame(SCHEMA, list(enumerate(texts))).repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    return tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids
