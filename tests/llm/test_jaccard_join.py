"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tallyhouse.llm.minhash import Banding, ngram_sets
from tests.llm.corpus import EDGE_CASE_TEXT_BY_ID, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force(texts: dict[int, str]) -> list[tuple]:
    def extract_ngrams(words: list[bytes]) -> set[tuple]:
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    ngrams = {
        doc_id: extract_ngrams(text.encode().lower().split())
        for doc_id, text in texts.items()
    }
    cluster_ids, match_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        if 5 * len(ngrams[a] & ngrams[b]) >= 4 * len(ngrams[a] | ngrams[b]):
            match_counts[a], match_counts[b] = match_counts[a] + 1, match_counts[b] + 1
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (
            doc_id,
            cluster_ids[doc_id],
            match_counts[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


@pytest.fixture(scope="module")
def texts():
    near_duplicates = [
        apply_random_edits(generate_text(1, 160), seed, edits=seed % 5)
        for seed in range(90)
    ]
    words = generate_text(2, 400).split()
    overlapping = [" ".join(words[start : start + 200]) for start in range(0, 200, 15)]
    unrelated = [generate_text(seed, 60) for seed in range(10, 20)]
    texts = [
        *near_duplicates,
        *near_duplicates[:7],
        *overlapping,
        *unrelated,
        unrelated[0].upper(),
        "too short",
        "too  short",
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.fixture
def text_tiles(monkeypatch):
    """Return a list that captures the text DataFrames sent for pairwise verification."""

    def capture_tiles(*args):
        tiles.append(original_tiles(*args))
        return tiles[-1]

    tiles, original_tiles = [], jaccard_join._tiles
    monkeypatch.setattr(jaccard_join, "_tiles", capture_tiles)
    return tiles


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_sets=12)]
)
def test_clusters_and_match_counts_are_exact_at_any_block_size(
    documents, texts, similarity
):
    expected = brute_force(dict(enumerate(texts)))
    assert_rows(cluster_near_duplicates(documents(texts), similarity), expected)
    deduplicated_rows = [
        (doc_id, texts[doc_id]) for doc_id, *_, is_canonical in expected if is_canonical
    ]
    assert_rows(drop_near_duplicates(documents(texts), similarity), deduplicated_rows)


def test_large_dense_cluster_is_counted_without_pairwise_comparison(
    documents, text_tiles
):
    template = generate_text(4, 300)
    clusters_df = cluster_near_duplicates(
        documents([f"{template} page{n}" for n in range(3000)])
    )
    assert_rows(clusters_df, [(n, 0, 2999, n == 0) for n in range(3000)])
    assert text_tiles[0].isEmpty()


def test_sparse_cluster_is_verified_exactly_without_shuffling_texts(
    documents, text_tiles
):
    texts = [
        apply_random_edits(generate_text(6, 200), seed, edits=3) for seed in range(400)
    ]
    texts += texts[:20]
    clusters_df = cluster_near_duplicates(
        documents(texts), SimilarityConfig(block_sets=16)
    )
    expected = brute_force(dict(enumerate(texts)))
    assert_rows(clusters_df, expected)
    assert len({match_count for _, _, match_count, _ in expected}) > 10
    assert text_tiles[0].isEmpty()


def test_pivot_without_matches_in_its_core_stays_in_separate_cluster(documents):
    words = generate_text(5, 300).split()
    outliers = [" ".join(words[:size]) for size in (235, 234)]
    texts = [*outliers, *(" ".join([*words, f"page{n}"]) for n in range(40))]
    clusters_df = cluster_near_duplicates(
        documents(texts), SimilarityConfig(block_sets=8, max_hashes=20)
    )
    assert_rows(clusters_df, brute_force(dict(enumerate(texts))))


def test_similarity_threshold_is_inclusive(documents):
    words = generate_text(3, 104).split()
    full_text, at_threshold, below_threshold = (
        " ".join(words[:size]) for size in (104, 84, 83)
    )
    pairs, members = find_similar_pairs(
        documents([full_text, at_threshold, below_threshold, full_text])
    )
    assert_rows(pairs, [(0, 1, 0.8), (1, 2, 79 / 80)])
    assert_rows(members, [(0, 0, 2), (1, 1, 1), (2, 2, 1), (3, 0, 2)])


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_banding_meets_target_recall_at_threshold(recall):
    banding = Banding.for_recall(0.8, recall, 256)
    assert (
        banding.recall(0.8)
        >= recall
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    full_hashes, prefix_hashes = (
        banding.hashes(
            ngram_sets(pa.array([generate_text(seed, size) for seed in range(3000)]), 5)
        )
        for size in (54, 44)
    )
    assert np.mean((full_hashes == prefix_hashes).any(axis=1)) == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_handles_edge_case_rows(odd_docs):
    assert_rows(cluster_near_duplicates(odd_docs), brute_force(EDGE_CASE_TEXT_BY_ID))
    assert_rows(
        drop_near_duplicates(odd_docs),
        [row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 6)],
    )


def test_finds_similar_pairs_in_edge_case_rows(odd_docs):
    pairs, members = find_similar_pairs(odd_docs)
    cluster_ids = {
        doc_id: cluster_id
        for doc_id, cluster_id, *_ in brute_force(EDGE_CASE_TEXT_BY_ID)
    }
    canonical_ids = {row.other_set_id: row.set_id for row in pairs.collect()}
    assert {
        row.doc_id: canonical_ids.get(row.set_id, row.set_id)
        for row in members.collect()
    } == cluster_ids


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(no_docs))
