"""Tests for graph operators (against Python reference implementations) and property graph loads."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators import connectivity
from tallyhouse.operators.connectivity import (
    connected_components,
    compute_hop_distances,
    neighbour_counts,
)
from tallyhouse.operators.graphs import (
    to_vertices,
    generate_member_pairs,
    with_properties,
)
from tallyhouse.plans import graph
from tallyhouse.session import setting
from tallyhouse.sources.raw import read_raw_tables
from tests.support import assert_rows, get_test_data_dir, collect_sorted_rows

RNG = random.Random(3)
MEMBERSHIPS_SCHEMA = "group bigint, member bigint"
EXTREME_IDS = [-(2**63), -65, -1, 63, 64, 2**63 - 1]
# One skewed group with a third of all rows, small overlapping groups, and an isolated member.
GROUPS = [
    [*EXTREME_IDS, *range(40)],
    *(RNG.sample(range(30, 130), 3) for _ in range(30)),
    [-65, 100],
    [5000],
]


def memberships(frame, groups):
    return frame(
        MEMBERSHIPS_SCHEMA,
        [(i, member) for i, group in enumerate(groups) for member in group],
    )


def neighbours(groups) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for group in groups:
        for member in group:
            adjacency[member] |= set(group) - {member}
    return adjacency


def distances(adjacency: dict[int, set[int]], source: int) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for member in queue:
        for neighbour in adjacency[member] - hops.keys():
            hops[neighbour] = hops[member] + 1
            queue.append(neighbour)
    return hops


def test_properties_preserve_nulls_large_ids_and_non_finite_numbers(frame):
    properties_ddl = "score double, team bigint, name string"
    rows = [
        ("1", math.nan, 2**63 - 1, 'a"\n😀'),
        ("2", -math.inf, None, ""),
        ("3", 0.1, 0, None),
    ]
    df = frame(f"id string, {properties_ddl}", [*rows, (None, 1.0, 1, "no id")])
    vertices = to_vertices(df, "id", "player", "score", "team", "name")
    assert_rows(
        with_properties(vertices, properties_ddl).drop("type", "properties"), rows
    )


def test_sliced_group_generates_each_pair_once(frame):
    pairs = generate_member_pairs(
        memberships(frame, GROUPS), "group", "member", slice_size=7
    )
    assert_rows(
        pairs.select("subject.group", "object.member", "subject.member"),
        [
            (i, *pair)
            for i, group in enumerate(GROUPS)
            for pair in combinations(sorted(group), 2)
        ],
    )


@pytest.mark.parametrize("slice_size", [1, 256])
def test_member_pairs_exclude_nulls_and_preserve_duplicates(frame, slice_size):
    rows = [
        (None, 1),
        (None, 2),
        (1, None),
        (1, 3),
        (1, 4),
        (1, 4),
        (2, None),
        (2, None),
    ]
    pairs = generate_member_pairs(
        frame(MEMBERSHIPS_SCHEMA, rows), "group", "member", slice_size
    )
    assert_rows(pairs.select("subject.member", "object.member"), [(4, 3), (4, 3)])


def test_player_pair_has_one_edge_per_type_despite_nulls(frame):
    schema = "game_id bigint, team_abbreviation string, player_id bigint, pts float"
    teammates = [(1, "A", 10, 1.0), (1, "A", 10, 2.0), (1, "A", 9, None)]
    opponents = [
        (2, "A", 10, 3.0),
        (2, "B", 9, None),
        (3, None, 10, 4.0),
        (3, None, 9, 5.0),
    ]
    null_key_rows = [(None, "A", 10, 1.0), (None, "A", 9, 1.0), (1, "A", None, 1.0)]
    edges = graph.build_player_player_edges(
        frame(schema, teammates + opponents + null_key_rows)
    )
    assert_rows(
        with_properties(edges, graph.PLAYER_PAIR_PROPERTIES).drop("properties"),
        [
            ("10", "player", "9", "player", "shares_team", 1, 2.0, None),
            ("10", "player", "9", "player", "plays_against", 2, 7.0, 5.0),
        ],
    )
    assert graph.build_player_player_edges(frame(schema, [])).isEmpty()


@pytest.mark.parametrize("large_group", [0, 10, 1000])
def test_neighbour_counts_are_exact(frame, large_group):
    groups = [*GROUPS, range(20, 70)]
    expected = [
        (member, len(adjacent)) for member, adjacent in neighbours(groups).items()
    ]
    assert_rows(
        neighbour_counts(memberships(frame, groups), large_group=large_group), expected
    )


def test_max_degree_search_prunes_candidates(frame, monkeypatch):
    def neighbour_counts_spy(df, members):
        counted_members.update(row.member for row in members.collect())
        return neighbour_counts(df, members)

    # 1 and 2 have the highest upper bounds but degree 1. 11 ties with 12 and wins on lowest ID.
    groups = [
        *[[1, 2]] * 9,
        [10, 11, 12, 13],
        [11, 12, 14],
        *([n, -n] for n in range(50, 99)),
    ]
    counted_members = set()
    monkeypatch.setattr(connectivity, "neighbour_counts", neighbour_counts_spy)
    assert (
        connectivity.find_max_degree_member(memberships(frame, groups), first_tries=3)
        == 11
    )
    assert counted_members == {1, 2, 11, 12}


def test_large_overlapping_groups_are_not_expanded_into_pairs(spark):
    size = 200_000
    groups = spark.range(2 * size).selectExpr(
        f"id div {size} AS group",
        f"xxhash64(id - id div {size} * {size // 2}) AS member",
    )
    counts = neighbour_counts(groups).groupBy("neighbours").count()
    assert_rows(counts, [(size - 1, size), (size * 3 // 2 - 1, size // 2)])


def test_components_merge_overlapping_groups_but_not_null_groups(frame):
    adjacency = neighbours(GROUPS)
    reachable = {member: distances(adjacency, member) for member in adjacency}
    null_group_df = frame(MEMBERSHIPS_SCHEMA, [(None, 0), (None, 5000), (None, 7777)])
    result = connected_components(memberships(frame, GROUPS).union(null_group_df))
    expected = [
        (member, min(component), len(component))
        for member, component in reachable.items()
    ]
    assert_rows(result, [*expected, (7777, 7777, 1)])


def test_components_converge_on_long_chain_across_partitions(spark):
    chain = spark.range(50_000).selectExpr(
        "id AS group", "explode(array(id, id + 1)) AS member"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = connected_components(chain)
    assert_rows(
        result.groupBy("component_id", "component_size").count(), [(0, 50_001, 50_001)]
    )


def test_hop_distances_are_shortest_with_and_without_frontier_broadcast(frame):
    groups = [[1, 2], [2, *range(10, 30)], [29, 3], [3, 4], [10, 4], [4, 5], [8, 9]]
    adjacency = neighbours(groups)
    hops = distances(adjacency, 1)
    result = compute_hop_distances(memberships(frame, groups), 1, broadcast_limit=5)
    assert_rows(result, [(member, hops.get(member)) for member in adjacency])


def test_empty_graph_has_no_components_or_hop_distances(frame):
    assert connected_components(frame(MEMBERSHIPS_SCHEMA, [])).isEmpty()
    assert compute_hop_distances(frame(MEMBERSHIPS_SCHEMA, []), None).isEmpty()


def test_graph_reload_adds_only_new_edge_type(spark, warehouse):
    inputs = read_raw_tables(
        spark, get_test_data_dir("sf0.001"), "games", "game_details", "teams"
    )
    first = collect_sorted_rows(graph.load_graph(warehouse, *inputs))
    second = collect_sorted_rows(
        graph.load_graph(warehouse, *inputs, with_team_edges=True)
    )
    assert [row[:2] for row in set(second) - set(first)] == [("edges", "plays_on")]
    assert set(first) < set(second)


@pytest.mark.parametrize(
    ("vertices", "rule"),
    [
        ([(None, "team", "{}")], r"not_null\(identifier\)"),
        ([("1", "team", "{}"), ("1", "team", "{}")], r"unique\(identifier, type\)"),
        ([("1", "coach", "{}")], r"allowed_values\(type\)"),
    ],
)
def test_invalid_vertices_are_rejected(warehouse, frame, vertices, rule):
    with pytest.raises(PySparkException, match=f"vertices breaks {rule}"):
        warehouse.load_partitions(
            graph.VERTICES, ["team"], frame(graph.VERTICES.columns, vertices)
        )
    assert warehouse.read(graph.VERTICES).isEmpty()
