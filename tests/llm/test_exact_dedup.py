"""Test exact deduplication on both the broadcast path for hot keys and the shuffle path."""

import hashlib
import random
from collections import Counter
from itertools import batched

import pytest

from tallyhouse.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    aggregate_hot_digests,
    misra_gries,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS
from tests.support import assert_rows, collect_sorted_rows

TEXTS = ["Hot", "HOT", "hot"] * 20 + [
    "É",
    "é",
    "pair",
    "Pair",
    "pair ",
    *map(str, range(40)),
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    result = []
    for doc_id, text in normalized:
        ids = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        result.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    return result


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_hot_key_split_does_not_change_result(documents, counters):
    expected = brute_force(list(enumerate(TEXTS)))
    assert_rows(find_duplicate_groups(documents(TEXTS), counters), expected)
    deduplicated_rows = [(row[0], TEXTS[row[0]]) for row in expected if row[3]]
    assert_rows(drop_exact_duplicates(documents(TEXTS), counters), deduplicated_rows)


def test_misra_gries_bounds_summary_size_and_undercount():
    rng = random.Random(0)
    values = [int(rng.paretovariate(0.5)) for _ in range(5000)]
    summary = misra_gries(batched(values, 300), 9)
    assert len(summary) <= 9
    assert all(
        0 <= n - summary[value] <= len(values) / 10
        for value, n in Counter(values).items()
    )


def test_hot_digest_is_detected_with_exact_aggregates(spark):
    digest_expr = "cast(cast(if(id % 3 = 0, -1, id) AS string) AS binary) AS digest"
    digests = spark.range(0, 9000, 1, 4).selectExpr("id AS doc_id", digest_expr)
    assert_rows(aggregate_hot_digests(digests, 8), [(b"-1", 8997, 3000)])


def test_handles_edge_case_rows(odd_docs):
    assert_rows(find_duplicate_groups(odd_docs), brute_force(EDGE_CASE_DOCUMENTS))
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df,
        [row for row in EDGE_CASE_ROWS if row[0] != 5 and row[1] is not None],
    )


def test_keeps_one_tied_row_deterministically(frame):
    df = frame("doc_id bigint, text string", [(1, "a"), (1, "a"), (1, "A")])
    assert (
        collect_sorted_rows(drop_exact_duplicates(df))
        == collect_sorted_rows(drop_exact_duplicates(df.orderBy("text")))
        != []
    )
    assert drop_exact_duplicates(df).count() == 1


def test_handles_empty_input(no_docs):
    assert find_duplicate_groups(no_docs).isEmpty()
    assert drop_exact_duplicates(no_docs).isEmpty()
