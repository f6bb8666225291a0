"""Test that pruning in large groups skips comparisons but loses no matches. Texts are synthetic."""

import pytest

from tallyhouse.llm.crowds import split_skewed_sets
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import generate_text
from tests.support import assert_rows

CLUSTERED_SETS_SCHEMA = """
    set_id bigint, copies bigint, ngrams bigint, core bigint, crowds array<bigint>, text string"""


def make_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


@pytest.mark.parametrize("all_linked", [True, False])
def test_only_sets_with_too_many_unique_ngrams_are_isolated(frame, all_linked):
    template = make_words("template", 40)
    article = make_words("article", 400)
    groups = {
        0: {
            **{n: template + make_words(f"page{n}", 11) for n in range(20)},
            20: template,
            # Similarity to the unmodified template is exactly at the threshold.
            21: template + make_words("short", 10),
            22: template + make_words("twin", 30),
            23: template + make_words("twin", 29),
            # All of its non-template n-grams are common to the other group's members.
            24: template + article,
        },
        30: {n: article + make_words(f"edit{n}", 1) for n in range(30, 33)},
    }
    rows = [
        (set_id, 1, len(words), core_id, [core_id], " ".join(words))
        for core_id, members in groups.items()
        for set_id, words in members.items()
    ]
    core_df, isolated_df, _ = split_skewed_sets(
        frame(CLUSTERED_SETS_SCHEMA, rows), 1, 0.8, all_linked
    )
    core_set_ids = {row.set_id for row in core_df.collect()}
    assert {30, 31, 32} <= core_set_ids
    assert len(core_set_ids & {*range(20)}) <= (0 if all_linked else 1)
    assert_rows(isolated_df, [(n, [0]) for n in range(20) if n not in core_set_ids])


def test_templated_page_clusters_match_brute_force(documents):
    template = generate_text(100, 120)
    texts = [f"{template} {generate_text(200 + n, 1 + n)}" for n in range(70)]
    texts += [f"{text} revised" for text in texts[40::10]]
    ngram_sets = [
        {*zip(*(text.split()[n:] for n in range(5)), strict=False)} for text in texts
    ]
    adjacency = [
        [n for n, b in enumerate(ngram_sets) if len(a & b) / len(a | b) >= 0.8]
        for a in ngram_sets
    ]
    cluster_ids = list(range(len(texts)))
    for _ in texts:
        cluster_ids = [
            min(cluster_ids[n] for n in neighbors) for neighbors in adjacency
        ]

    docs = documents(texts)
    config = SimilarityConfig(recall=0.999999, block_sets=8)
    expected = [
        (n, cluster_ids[n], len(adjacency[n]) - 1, cluster_ids[n] == n)
        for n in range(len(texts))
    ]
    assert_rows(cluster_near_duplicates(docs, config), expected)
    assert_rows(
        drop_near_duplicates(docs, config), [(n, texts[n]) for n in set(cluster_ids)]
    )
