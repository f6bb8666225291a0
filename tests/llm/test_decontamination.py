"""Test suffix-automaton decontamination against a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import BenchmarkIndex, decontaminate, find_overlaps
from tallyhouse.llm.words import Words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def occurrences(text: str | None, items: list[tuple], window: int) -> set[tuple]:
    words, matches = tokenize(text), set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        starts = (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        )
        matches |= {((start, start + size), item_id) for start in starts}
    return matches


def find_longest_overlap(text: str | None, items: list[tuple], window: int) -> int:
    """Return the longest overlap in words, growing the window until it no longer matches."""
    matches = occurrences(text, items, window)
    longest = max((stop - start for (start, stop), _ in matches), default=0)
    return (
        longest
        if longest < window
        else max(longest, find_longest_overlap(text, items, window + 1))
    )


def brute_force(rows: list[tuple], items: list[tuple], window: int = 10) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        matches = occurrences(text, items, window)
        matched_positions = {
            position for span, _ in matches for position in range(*span)
        }
        item_ids = sorted(
            {str(item_id) for _, item_id in matches if item_id is not None}
        )
        longest = find_longest_overlap(text, items, window)
        result.append(
            (doc_id, len(tokenize(text)), len(matched_positions), item_ids, longest)
        )
    return result


@pytest.mark.parametrize("seed", range(40))
def test_index_finds_all_ngram_occurrences(seed):
    rng = random.Random(seed)
    window = rng.randrange(1, 7)
    vocab_size = rng.randrange(2, 5)
    items = [
        (str(n), generate_text(rng.random(), rng.randrange(14), vocab_size))
        for n in range(8)
    ]
    texts = [
        generate_text(rng.random(), rng.randrange(60), vocab_size + 1)
        for _ in range(10)
    ]
    index = BenchmarkIndex(
        pa.table(list(map(list, zip(*items))), ["item_id", "text"]), window
    )
    expected_per_doc = (occurrences(text, items, window) for text in texts)
    expected = {
        (doc_index, *match)
        for doc_index, doc_matches in enumerate(expected_per_doc)
        for match in doc_matches
    }
    matches = list(index.occurrences(Words.of(pa.array(texts))))
    actual = {
        (i, span, item_id)
        for i, span, state, _ in matches
        for item_id in index.items_with(state)
    }
    assert actual == expected
    for doc_index, text in enumerate(texts):
        longest = max(
            (match_length for i, *_, match_length in matches if i == doc_index),
            default=0,
        )
        assert longest == find_longest_overlap(text, items, window)


@pytest.mark.parametrize("shard_bytes", [200, 2**20])
def test_handles_edge_case_rows_and_items_at_any_shard_count(
    odd_docs, frame, shard_bytes
):
    items = [
        *[(10, SHARED_TEXT.upper().replace(" ", ", ")[:150])] * 2,
        (9, SHARED_TEXT[70:]),
        (9, LONG_TEXT[-100:]),
        (2, "GRöße?"),
        (3, "GRÖßE"),
        (None, "no-id"),
        (4, None),
        (5, "..."),
    ]
    overlaps_df = find_overlaps(
        odd_docs, frame(ITEMS_SCHEMA, items), shard_bytes=shard_bytes
    )
    assert_rows(overlaps_df.drop("spans"), brute_force(EDGE_CASE_DOCUMENTS, items))
    clean_df = decontaminate(
        odd_docs, frame(ITEMS_SCHEMA, items), max_coverage=0, shard_bytes=shard_bytes
    )
    assert_rows(
        clean_df, [row for row in EDGE_CASE_ROWS if not occurrences(row[1], items, 10)]
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(4, 40), (4, 600), (1, 300)])
def test_scans_corpus_three_times_at_any_shard_count(spark, frame, window, shard_bytes):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(n, generate_text(n, 2 + n % 13, 7)) for n in range(40)]
    rows = [(n, generate_text(100 + n, n, 8)) for n in range(60)]
    rows += [(60 + n, f"{items[n][1]}. {items[n + 1][1]}") for n in range(20)] * 2
    rows_read = spark.sparkContext.accumulator(0)
    docs = frame("doc_id bigint, text string", rows)
    docs = docs.mapInArrow(count_rows, docs.schema)
    overlaps_df = find_overlaps(docs, frame(ITEMS_SCHEMA, items), window, shard_bytes)
    assert_rows(overlaps_df.drop("spans"), brute_force(rows, items, window))
    assert rows_read.value == 3 * len(rows)


def test_removes_spans_up_to_coverage_limit_without_shuffle(documents, frame):
    texts = [
        "Mine: what is Two + two? Also mine, this.",
        "So what is two two",
        "what is two",
    ]
    clean_df = decontaminate(
        documents(texts).cache(), frame(ITEMS_SCHEMA, [(1, "What is two & two")])
    )
    assert_rows(clean_df, [(0, "Mine: Also mine, this."), (2, "what is two")])
    assert (
        "Exchange" not in get_executed_plan(clean_df).partition("InMemoryTableScan")[0]
    )


def test_removes_spans_from_edge_case_and_long_rows(odd_docs, frame):
    excerpts = [
        " ".join(text.split()[3:15]) for text in (LONG_TEXT[-500:], SHARED_TEXT)
    ]

    def remove_excerpts(text: str | None) -> str | None:
        return text and text.replace(f"{excerpts[0]} ", "").replace(
            f"{excerpts[1]} ", ""
        )

    clean_df = decontaminate(odd_docs, frame(ITEMS_SCHEMA, enumerate(excerpts)))
    assert_rows(
        clean_df,
        [
            (doc_id, remove_excerpts(text), *rest)
            for doc_id, text, *rest in EDGE_CASE_ROWS
        ],
    )


def test_handles_empty_corpus_or_benchmark(no_docs, odd_docs, frame):
    assert find_overlaps(no_docs, frame(ITEMS_SCHEMA, [(1, "a")])).isEmpty()
    assert_rows(decontaminate(odd_docs, frame(ITEMS_SCHEMA, [])), EDGE_CASE_ROWS)


def test_handles_shards_without_documents_or_words(no_docs, odd_docs, frame):
    assert find_overlaps(
        no_docs, frame(ITEMS_SCHEMA, [(1, "a b")]), shard_bytes=2
    ).isEmpty()
    assert_rows(
        decontaminate(odd_docs, frame(ITEMS_SCHEMA, [(1, "...")]), shard_bytes=2),
        EDGE_CASE_ROWS,
    )
