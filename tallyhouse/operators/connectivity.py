"""Connectivity algorithms for a graph whose nodes are neighbours when they share a group.

The input, ``memberships``, has distinct rows of a ``group`` of any type and a BIGINT ``member``.
A group of n members implies n squared edges, so these operators work directly on memberships.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach, union_by_name
from tallyhouse.scratch import checkpoint, stage, stage_result
from tallyhouse.shipping import ship_package

# Arrow batches that a task merges at a time: two million edges at Spark's default batch size.
BATCHES_PER_MERGE = 200
# Broadcast a BFS frontier with up to this many memberships (tens of megabytes of ids).
BROADCAST_LIMIT_ROWS = 1_000_000
FIRST_TRIES = 16


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component_id`` (minimum member id) and ``component_size``.

    Null groups create no edges. Each iteration contracts connected nodes and continues with the
    edges between the contracted nodes. Root priorities are re-randomised every iteration, so a
    constant fraction of the nodes is expected to be eliminated each time, and even a long chain
    needs only O(log n) iterations.
    """
    member_roots = stage_result(lambda: _find_roots(memberships))
    components = member_roots.groupBy("root").agg(
        F.min("member").alias("component_id"), F.count("*").alias("component_size")
    )
    return attach(member_roots, components, ["root"]).drop("root")


def _find_roots(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with the ``root`` node that its component was contracted into."""
    memberships = stage(memberships)
    representatives = memberships.groupBy("group").agg(F.min("member").alias("b"))
    edges = attach(memberships, representatives, ["group"]).select(
        F.col("member").alias("a"), "b"
    )
    root_mappings = []
    for seed in count():
        edges = stage(edges.filter(F.col("a") != F.col("b")).distinct())
        if edges.isEmpty():
            break
        root_mapping = stage(_merge_linked_nodes(edges, seed))
        root_mappings.append(root_mapping)
        edges = _remap_nodes(_remap_nodes(edges, root_mapping, "a"), root_mapping, "b")

    identity_mapping = memberships.select(
        "member", F.col("member").alias("root")
    ).distinct()
    # Compose the mappings in reverse order to keep all joins but the final one small.
    reversed_mappings = reversed([identity_mapping, *root_mappings])
    return reduce(
        lambda acc, mapping: _remap_nodes(mapping, acc, "root"), reversed_mappings
    )


def find_min_connected_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given an in-memory edge list."""
    root = np.arange(num_nodes)
    while (left != right).any():
        # Union-find: point each edge's higher endpoint at its lower one, then compress paths.
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def _remap_nodes(df: DataFrame, root_mapping: DataFrame, node_col: str) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots, leaving unmapped nodes unchanged."""
    joined = attach(df, root_mapping.toDF(node_col, "_root"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")


def _merge_linked_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the lowest-hash node that any task finds connected to it."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_MERGE):
            a, b, a_hash, b_hash = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            hashes = np.concatenate([a_hash, b_hash])
            # Index the chunk's nodes in hash order.
            _, first_indices, ranks = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            root = find_min_connected_nodes(len(nodes), *np.split(ranks, 2))
            yield pa.record_batch({"node": nodes, "root": nodes[root]})

    def hash_node(node_col: str) -> Column:
        # This hash is one-to-one on a single BIGINT, so nodes never collide.
        return F.xxhash64(F.lit(seed), node_col)

    ship_package(edges.sparkSession)
    return (
        edges.select(
            "a", "b", hash_node("a").alias("a_draw"), hash_node("b").alias("b_draw")
        )
        .mapInArrow(find_local_roots, "node bigint, root bigint")
        .groupBy("node")
        .agg(F.min_by("root", hash_node("root")).alias("root"))
    )


def find_max_degree_member(
    memberships: DataFrame, first_tries: int = FIRST_TRIES
) -> int | None:
    """Return the member with the most distinct neighbours, breaking ties by lowest id.

    A member's group sizes give an upper bound on its degree. Exact degrees are computed for the
    ``first_tries`` members with the highest bounds, then only for those whose bound could still
    beat the best result.
    """
    group_sizes = memberships.groupBy("group").agg((F.count("*") - 1).alias("others"))
    upper_bounds = checkpoint(
        attach(memberships, group_sizes, ["group"])
        .groupBy("member")
        .agg(F.sum("others").alias("bound"))
    )

    def find_best(members: DataFrame) -> Row | None:
        counts = neighbour_counts(memberships, members.select("member"))
        return counts.orderBy(F.desc("neighbours"), "member").first()

    bound, member = F.col("bound"), F.col("member")
    best = find_best(upper_bounds.orderBy(bound.desc(), member).limit(first_tries))
    if best is None:
        return None
    could_win_tie = (bound == best.neighbours) & (member <= best.member)
    candidates = upper_bounds.filter((bound > best.neighbours) | could_win_tie)
    return (best if candidates.count() <= first_tries else find_best(candidates)).member


def neighbour_counts(
    memberships: DataFrame, members: DataFrame | None = None, large_group: int = 256
) -> DataFrame:
    """Return the exact number of distinct ``neighbours`` for each of ``members`` (default: all).

    Groups are unioned as bitmaps with 64 ids per word. Groups with more than ``large_group``
    members are not expanded per member. Instead, each distinct set of large groups (identified by
    the ``crowd`` column) is unioned and counted once. A member's small groups then contribute any
    neighbours that its large groups do not cover.
    """
    selected = (
        memberships
        if members is None
        else checkpoint(attach(memberships, members, ["member"]))
    )
    group_members = attach(memberships, selected.select("group").distinct(), ["group"])
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("member", 64).cast("int")
    )
    word_index = F.shiftright("member", 6).alias("word")
    bitmaps = checkpoint(
        group_members.groupBy("group", word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    group_sizes = bitmaps.groupBy("group").agg(F.sum(F.bit_count("bits")).alias("size"))
    large_groups = group_sizes.filter(F.col("size") > large_group).select("group")

    # Identify each set of large groups by an order-independent 128-bit hash.
    large_memberships = attach(selected, large_groups, ["group"])
    group_set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in range(2))
    )
    group_sets = large_memberships.groupBy("member").agg(group_set_hash.alias("crowd"))
    representatives = group_sets.groupBy("crowd").agg(F.min("member").alias("member"))
    group_set_bitmaps = (
        attach(large_memberships, representatives, ["member"])
        .transform(attach, bitmaps, ["group"])
        .groupBy("crowd", "word")
        .agg(F.bit_or("bits").alias("known"))
    )
    group_set_sizes = group_set_bitmaps.groupBy("crowd").agg(
        F.sum(F.bit_count("known")).alias("met")
    )

    uncounted_bits = F.col("bits").bitwiseAND(F.bitwise_not(F.zeroifnull("known")))
    small_group_counts = (
        attach(selected, bitmaps.join(large_groups, "group", "left_anti"), ["group"])
        .groupBy("member", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .transform(attach, group_sets, ["member"], "left")
        .transform(attach, group_set_bitmaps, ["crowd", "word"], "left")
        .select("member", F.bit_count(uncounted_bits).alias("met"))
    )
    counts = union_by_name(
        attach(group_sets, group_set_sizes, ["crowd"]), small_group_counts
    )
    return counts.groupBy("member").agg((F.sum("met") - 1).alias("neighbours"))


def compute_hop_distances(
    memberships: DataFrame,
    source: int | None,
    broadcast_limit: int = BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Return each ``member`` with its minimum ``hops`` from ``source``, or null if unreachable.

    Runs a breadth-first search from members to their groups and on to those groups' members.
    A frontier's membership count bounds both its members and its groups. While that count is
    within ``broadcast_limit`` they are broadcast, so ``memberships`` is scanned but not shuffled.
    Rows of visited members are pruned whenever they exceed half of the remaining rows.
    """
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    memberships = checkpoint(attach(memberships, degrees, ["member"]))

    def with_hops(hops: int | None, df: DataFrame) -> DataFrame:
        return df.select("member", "degree", F.lit(hops).cast("int").alias("hops"))

    levels: list[DataFrame] = []
    reached = memberships.filter(F.col("member") == source)
    remaining_rows = memberships.count()
    visited_rows = 0
    first_unpruned_level = 0
    for hops in count():
        # A neighbour of the frontier is either unvisited or in one of the last two levels.
        min_hops = _aggregate_min_hops([with_hops(hops, reached), *levels[-2:]])
        frontier = checkpoint(min_hops.filter(F.col("hops") == hops))
        num_memberships = frontier.agg(F.sum("degree")).first()[0]
        if not num_memberships:
            break
        if 2 * visited_rows > remaining_rows:
            visited_members = union_by_name(*levels[first_unpruned_level:])
            memberships = stage(
                memberships.join(visited_members, "member", "left_anti")
            )
            remaining_rows = remaining_rows - visited_rows
            visited_rows = 0
            first_unpruned_level = hops
        levels.append(frontier)
        visited_rows += num_memberships
        maybe_broadcast = (
            F.broadcast if num_memberships <= broadcast_limit else lambda df: df
        )
        groups = memberships.join(
            maybe_broadcast(frontier.select("member")), "member"
        ).select("group")
        reached = attach(memberships, maybe_broadcast(groups.distinct()), ["group"])
    return _aggregate_min_hops([with_hops(None, memberships), *levels]).drop("degree")


def _aggregate_min_hops(levels: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(*levels)
        .groupBy("member", "degree")
        .agg(F.min("hops").alias("hops"))
    )
