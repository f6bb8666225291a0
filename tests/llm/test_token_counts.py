"""Test the token-counting transducer against the tokenizers library."""

import operator
import random
from functools import reduce
from itertools import accumulate
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.reports import COUNTING_TOKENIZER
from tallyhouse.llm.token_counts import count_tokens, prefix_scan
from tallyhouse.llm.token_transducer import BOUNDARY, START, CountingTransducer
from tallyhouse.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, tricky_texts
from tests.support import assert_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def transducer(path):
    return CountingTransducer(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library_count(path):
    reference = Tokenizer.from_file(path)
    return lambda text: len(reference.encode(text or "", add_special_tokens=False))


def test_composed_chunks_match_library_count_for_any_chunk_size(
    transducer, library_count
):
    rng = random.Random(0)
    for text in tricky_texts(3000):
        normalized, chunk_size = transducer.normalise(text), rng.randrange(1, 12)
        state_maps = [
            transducer.state_map(normalized[i : i + chunk_size])
            for i in range(0, len(normalized), chunk_size)
        ]
        composed = prefix_scan([BOUNDARY, *state_maps, BOUNDARY], transducer.compose)[
            -1
        ]
        assert composed == reduce(transducer.compose, [BOUNDARY, *state_maps, BOUNDARY])
        assert composed.tokens == library_count(text), repr(text)


def test_token_count_matches_library_for_latin_characters(transducer, library_count):
    for text in (
        f"a{chr(code_point)}{chr(code_point)}b" for code_point in range(0x380)
    ):
        result = transducer.run(START, transducer.normalise(text) + " ")
        assert result == (START, library_count(text))


@pytest.mark.parametrize("unit", ["a", "ha", "!", "中", "internationalization"])
def test_state_size_is_bounded_for_very_long_words(transducer, unit):
    state, token_count = transducer.run(START, unit * 2000)
    assert len(state) < 100 < token_count


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_matches_accumulate(length):
    letters = list("abcdefghij"[:length])
    assert prefix_scan(letters, operator.add) == list(accumulate(letters))


@pytest.mark.parametrize("spread_bytes", [0, 100, 2**30])
def test_edge_case_counts_match_with_and_without_redistribution(
    odd_docs, path, library_count, spread_bytes
):
    counts_df = count_tokens(
        odd_docs, path, chunk_characters=97, spread_bytes=spread_bytes
    )
    expected = [
        (n, len((text or "").encode()), library_count(text))
        for n, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(counts_df.drop("chunk_tokens"), expected)


def test_chunk_token_counts_are_cumulative(documents, path):
    counts_df = count_tokens(
        documents(["one two six ten red"]), path, chunk_characters=8
    )
    assert_rows(counts_df, [(0, 19, 5, [2, 4, 4])])


def test_empty_input_returns_no_counts(no_docs, path):
    assert count_tokens(no_docs, path).isEmpty()


def test_rejects_unsupported_tokenizer(tokenizer):
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(Path(tokenizer).read_text(encoding="utf-8"))
