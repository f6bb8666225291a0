"""Verify pairs in a family (a loose group of near duplicates) using their centroid differences.

Two sets differ in precisely the n-grams where exactly one of them differs from the centroid, so
their sizes and differences give the exact Jaccard similarity of the full sets. A lightly edited
duplicate has only a few dozen differences, so no text is shuffled, a block fits many times more
sets, and each pair is verified once regardless of how many buckets it shares.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import overlaps
from tallyhouse.llm.tasks import Columns, keep, map_groups
from tallyhouse.operators.connectivity import find_min_connected_nodes
from tallyhouse.operators.joins import attach

LINK_SCHEMA = "group bigint, member bigint, links bigint"
STRIPS_PER_BLOCK = 8


def compute_family_links(
    families: DataFrame, threshold: float, strip_size: int, block_ngrams: int
) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows for the pairs within each family in ``SkewedSets.families``.

    Pairs where both sets are ``near`` are skipped, so a family with only ``near`` sets needs no
    comparisons. Each ``member`` is connected to its ``group``, and summing ``links`` over its rows
    gives the number of documents linked to it. A task holds two blocks of at most roughly
    ``block_ngrams`` differences, and compares ``strip_size`` sets from each at a time.
    """

    def count_blocks(condition: Column) -> Column:
        by_sets = F.count_if(condition) / (STRIPS_PER_BLOCK * strip_size)
        by_ngrams = F.sum(F.when(condition, F.size("differences"))) / block_ngrams
        return F.ceil(F.greatest(by_sets, by_ngrams))

    is_near = F.col("near")
    sizes = families.groupBy("core").agg(
        count_blocks(~is_near).alias("outer"), count_blocks(is_near).alias("inner")
    )
    tiles = assign_tiles(
        attach(families, keep(sizes.filter(F.col("outer") > 0)), ["core"]), is_near
    )
    return map_groups(
        tiles.select(
            "core", "low", "high", "block", "set_id", "copies", "ngrams", "differences"
        ),
        ["core", "low", "high"],
        lambda tile: _summarise_tile(tile, threshold, strip_size),
        LINK_SCHEMA,
    )


def assign_tiles(members: DataFrame, is_inner: Column) -> DataFrame:
    """Assign each member a ``block`` and replicate it to that block's (``low``, ``high``) tiles.

    ``outer`` and ``inner`` hold the group's block counts. Inner blocks pair only with outer blocks.
    """
    outer = F.col("outer")
    inner = F.col("inner")
    set_hash = F.xxhash64("set_id")
    block = F.when(is_inner, outer + F.pmod(set_hash, inner)).otherwise(
        F.pmod(set_hash, outer)
    )
    num_tiles = F.when(is_inner, outer).otherwise(outer + inner)
    return (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _summarise_tile(tile: pa.Table, threshold: float, strip_size: int) -> Columns:
    """Compute a tile's link counts and spanning forest, two strips at a time to bound memory."""
    ids, copies, sizes = (
        tile[name].to_numpy() for name in ("set_id", "copies", "ngrams")
    )
    differences = tile["differences"].to_numpy()
    diff_counts = np.fromiter(map(len, differences), np.int64)
    roots = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for left, right in _iter_strip_pairs(tile, strip_size):
        shared_diffs = overlaps(differences[left], differences[right])
        sym_diff_size = (
            np.add.outer(diff_counts[left], diff_counts[right]) - 2 * shared_diffs
        )
        total_size = np.add.outer(sizes[left], sizes[right])
        is_linked = (total_size - sym_diff_size) / (
            total_size + sym_diff_size
        ) >= threshold
        if left is right:
            is_linked = np.triu(is_linked, 1)
        links[left] += is_linked @ copies[right]
        links[right] += copies[left] @ is_linked
        left_idx, right_idx = np.nonzero(
            is_linked & np.not_equal.outer(roots[left], roots[right])
        )
        roots = find_min_connected_nodes(
            len(ids), roots[left[left_idx]], roots[right[right_idx]]
        )[roots]
    return [ids[roots[links > 0]], ids[links > 0], links[links > 0]]


def _iter_strip_pairs(
    tile: pa.Table, strip_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def split_block(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(tile["block"].to_numpy() == block)
        return [
            rows[start : start + strip_size]
            for start in range(0, len(rows), strip_size)
        ]

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if low == high:
        return combinations_with_replacement(split_block(low), 2)
    return product(split_block(low), split_block(high))
