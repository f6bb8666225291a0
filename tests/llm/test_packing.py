"""Test that every token is packed exactly once and the genetic algorithm beats greedy packing."""

from collections import defaultdict
from itertools import count

import numpy as np
import pytest

from tallyhouse.llm.bin_evolution import UNASSIGNED, Island
from tallyhouse.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_documents,
    pack,
)
from tests.llm.corpus import EDGE_CASE_TEXT_BY_ID
from tests.support import assert_rows, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint, offset string, shard string"
# These fill exactly 12 bins of capacity 100, as 44 + 32 + 24. Best-fit decreasing needs 14.
HARD_TO_PACK_LENGTHS = [44, 32, 24] * 12


def decode_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


def brute_force_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of bins, using exhaustive search over increasing bin counts."""

    def can_pack(items: list[int], free_capacities: list[int]) -> bool:
        return not items or any(
            can_pack(
                items[1:],
                [*free_capacities[:i], free - items[0], *free_capacities[i + 1 :]],
            )
            for i, free in enumerate(free_capacities)
            if free >= items[0] and free not in free_capacities[:i]
        )

    return next(
        num_bins
        for num_bins in count(1)
        if can_pack(sorted(lengths)[::-1], [capacity] * num_bins)
    )


def genetic_bin_count(lengths: np.ndarray, capacity: int) -> int:
    """Return the bin count found by a single-island genetic search with the default config."""
    island = Island(lengths, capacity, np.random.default_rng(0))
    config = SearchConfig()
    num_children = config.epochs * config.children_per_epoch
    best, *_ = island.evolve(
        island.founders(config.population), config.population, num_children
    )
    assert best.min() == 0
    assert island.fills(best).max() <= capacity
    return best.max() + 1


@pytest.mark.parametrize("seed", range(30))
def test_small_inputs_match_brute_force_optimum(seed):
    lengths = np.random.default_rng(seed).integers(18, 52, 13)
    assert genetic_bin_count(lengths, 100) == brute_force_bin_count(
        lengths.tolist(), 100
    )


def test_full_hard_to_pack_shard_is_within_one_percent_of_lower_bound():
    lengths = np.random.default_rng(0).integers(400, 1000, SearchConfig().shard_pieces)
    assert genetic_bin_count(lengths, 2048) < 1.01 * lengths.sum() / 2048


def test_documents_round_trip_through_packed_sequences(
    odd_docs, tokenizer, library_ids
):
    pieces = split_documents(odd_docs, tokenizer, end_id=7, capacity=64)
    packed_df = pack(pieces, 64, SearchConfig(shard_pieces=1500, epochs=2)).cache()
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id])
        assert row.length == 64 or row.piece == 0
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        doc_id: [*library_ids(text), 7] for doc_id, text in EDGE_CASE_TEXT_BY_ID.items()
    }
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_splits_only_oversized_documents_with_remainder_first(documents, tokenizer):
    pieces = split_documents(
        documents([" a" * 3, " a" * 4, " a" * 7]), tokenizer, 0, capacity=4
    )
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert_rows(pieces.drop("ids"), expected)


def test_genetic_search_beats_best_fit_decreasing_and_is_deterministic(frame):
    (greedy,) = Island(
        np.array(HARD_TO_PACK_LENGTHS), 100, np.random.default_rng(0)
    ).founders(1)
    pieces = frame(
        PIECES_SCHEMA,
        [
            (n, 0, length, "stale", "own")
            for n, length in enumerate(HARD_TO_PACK_LENGTHS)
        ],
    )
    config = SearchConfig(children_per_epoch=300)
    packed_df = pack(pieces, 100, config)
    assert_rows(
        packed_df.groupBy("sequence_id").sum("length").drop("sequence_id"),
        [(100,)] * 12,
    )
    assert greedy.max() + 1 > 12
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(pieces.repartition(3), 100, config)
    )


def test_crossover_inherits_whole_bins_without_duplicating_items():
    lengths = np.random.default_rng(0).integers(10, 60, 200)
    island = Island(lengths, 100, np.random.default_rng(1))

    def get_bins(packing: np.ndarray) -> set[tuple]:
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {UNASSIGNED}
        }

    parent_a, parent_b = (
        island.best_fit(np.full(200, UNASSIGNED), noise) for noise in (0, 1)
    )
    child = island.crossover(parent_a, parent_b)
    assert get_bins(child) <= get_bins(parent_a) | get_bins(parent_b)
    assert get_bins(child) - get_bins(parent_a)
    repaired = island.best_fit(child, noise=0)
    assert repaired.min() == 0
    assert island.fills(repaired).max() <= 100


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack(frame(PIECES_SCHEMA, [(1, 0, length, None, None)]), 100)


@pytest.mark.parametrize("doc_id", [1, None])
def test_rejects_duplicate_or_null_piece_keys(frame, doc_id):
    with pytest.raises(ValueError, match="no two the same"):
        pack(
            frame(PIECES_SCHEMA, [(1, 0, 5, None, None), (doc_id, 0, 5, None, None)]),
            100,
        )


def test_handles_empty_input(no_docs, tokenizer):
    assert assemble_sequences(pack(split_documents(no_docs, tokenizer, 0))).isEmpty()
