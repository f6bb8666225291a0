"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import random

import numpy as np
import pytest

from tallyhouse.llm.exchange import MESSAGE_SCHEMA, Exchange
from tallyhouse.llm.substring_dedup import drop_duplicate_spans, find_duplicate_spans
from tallyhouse.llm.tasks import map_partitions
from tests.llm.corpus import EDGE_CASE_TEXT_BY_ID, generate_text
from tests.support import assert_rows, collect_sorted_rows


def brute_force(texts: dict[int, str], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        rows.append((doc_id, len(words), len(removed_positions), retained_words))
    return rows


def normalize_result(result_df) -> list[tuple]:
    return [
        (*row[:3], row[-1].encode().split()) for row in collect_sorted_rows(result_df)
    ]


@pytest.mark.parametrize(
    "tuning",
    [
        {"group_bytes": 500},
        {"fingerprint_bits": 5},
        {"group_bytes": 2000, "max_fan": 2, "fingerprint_bits": 8},
    ],
)
def test_dedup_is_exact_despite_fingerprint_collisions(documents, tuning):
    rng = random.Random(1)
    words = ["a", "A", "é", "x" * 33 + "y", "x" * 33 + "z", "b b"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "\n", "\t\r", "\v"])
            for _ in range(size)
        )
        for size in range(45)
    ]
    result_df = drop_duplicate_spans(documents(texts), 4, **tuning)
    assert normalize_result(result_df) == brute_force(dict(enumerate(texts)), 4)


def test_long_duplicate_is_merged_into_one_span_with_source_range(documents):
    passage = generate_text(2, 900)
    texts = [
        f"{generate_text(3, 7)} {passage}",
        f"{passage} {generate_text(4, 30)}",
        "ha " * 5000,
        generate_text(5, 50),
    ]
    spans_df = find_duplicate_spans(
        documents(texts).repartitionByRange(4, "doc_id"), group_bytes=2000
    )
    assert_rows(spans_df, [(1, 0, 900, 0, 7, 907), (2, 1, 5000, 2, 0, 4999)])


def test_preserves_whitespace_in_remaining_text(documents):
    result_df = drop_duplicate_spans(
        documents(["a b c", " x\n\na b\tc  y\n"]), window=3
    )
    removed_span = {"start": 1, "stop": 4}
    assert_rows(
        result_df, [(0, 3, 0, [], "a b c"), (1, 5, 3, [removed_span], " x\n\ny\n")]
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert normalize_result(drop_duplicate_spans(odd_docs)) == brute_force(
        EDGE_CASE_TEXT_BY_ID, 20
    )


def test_empty_input(no_docs):
    assert drop_duplicate_spans(no_docs).isEmpty()


def test_multilevel_exchange_groups_by_key_without_losing_records(spark):
    exchange = Exchange.among(27, key=lambda records: records[0], max_fan=3)

    def send(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield exchange.send(int(ids[0]), np.stack([ids % 500, ids]))

    def count_by_key(inbox):
        keys, counts = np.unique(inbox.records(2)[0], return_counts=True)
        return [keys, counts, [inbox.address] * len(keys)]

    messages_df = map_partitions(spark.range(0, 5000, 1, 4), send, MESSAGE_SCHEMA)
    rows = collect_sorted_rows(
        exchange.receive(
            messages_df, count_by_key, "key bigint, n bigint, address bigint"
        )
    )
    assert exchange.levels == 3
    assert [row[:2] for row in rows] == [(key, 10) for key in range(500)]
    assert {row[2] for row in rows} == set(range(27))


@pytest.mark.parametrize("senders", [27, 2700])
def test_hot_key_is_combined_at_intermediate_levels(spark, senders):
    exchange = Exchange.among(27, key=lambda records: records[0], max_fan=3)

    def send(batches):
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            yield exchange.send(sender, np.array([[7], [1]]))

    def combine_counts(inbox):
        return [np.array([[7], [inbox.records(2)[1].sum()]])]

    def count_and_sum(inbox):
        counts = inbox.records(2)[1]
        return [[len(counts)], [counts.sum()]]

    messages_df = map_partitions(spark.range(0, senders, 1, 3), send, MESSAGE_SCHEMA)
    assert_rows(
        exchange.receive(
            messages_df, count_and_sum, "n bigint, sum bigint", combine_counts
        ),
        [(3, senders)],
    )
