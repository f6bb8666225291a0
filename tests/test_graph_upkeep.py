"""Tests that incremental graph updates produce the same result as a full load."""

import re

import pytest
from pyspark.sql.types import StructType

from tallyhouse.plans.graph import EDGES, VERTICES, load_graph
from tallyhouse.plans.graph_upkeep import add_games, property_graph_upkeep
from tallyhouse.session import setting
from tallyhouse.sources.raw import SCHEMAS, raw_path, read_raw_tables
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    assert_stored,
    data_files,
    physical_plan,
    collect_sorted_rows,
    shuffled_rows,
    stopped_before,
)


@pytest.fixture
def league(frame, tmp_path):
    """Return a function that writes raw games and game details, with all other columns null."""

    def write_table(name: str, columns: str, rows) -> None:
        field_names = StructType.fromDDL(SCHEMAS[name]).names
        records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        df = frame(SCHEMAS[name], [tuple(map(row.get, field_names)) for row in records])
        df.write.parquet(raw_path(str(tmp_path), name))

    def write_raw_tables(games, details) -> str:
        write_table("games", "game_id season", games)
        write_table("game_details", "game_id player_id team_abbreviation pts", details)
        write_table("teams", "", [])
        return str(tmp_path)

    return write_raw_tables


def test_incremental_load_matches_full_load_after_failure_and_retry(
    spark, warehouse, data_dir
):
    def filter_batch(condition: str):
        return games.filter(condition), details.filter(condition)

    games, details, teams = read_raw_tables(
        spark, data_dir, "games", "game_details", "teams"
    )
    full_warehouse = Warehouse.scratch(spark)
    load_graph(full_warehouse, games, details, teams, with_team_edges=True)
    load_graph(
        warehouse,
        *filter_batch("pmod(nvl(game_id, 0), 3) = 0"),
        teams,
        with_team_edges=True
    )
    first_batch = filter_batch("pmod(game_id, 3) = 1")
    overlapping_batch = filter_batch("pmod(game_id, 3) > 0")
    edges_before = collect_sorted_rows(warehouse.read(EDGES))
    with stopped_before(
        VersionedTable, "_show", lambda versioned, *_: versioned.table == EDGES
    ):
        add_games(warehouse, *first_batch)
    assert_stored(warehouse, EDGES, edges_before)
    with pytest.raises(ValueError, match="run that one again first"):
        add_games(warehouse, *overlapping_batch)

    add_games(warehouse, *first_batch)
    add_games(warehouse, *overlapping_batch)
    for table in (VERTICES, EDGES):
        assert_stored(warehouse, table, collect_sorted_rows(full_warehouse.read(table)))
    files_before = data_files(warehouse.root)
    add_games(warehouse, games, details)
    assert data_files(warehouse.root) == files_before


def test_previous_games_lookup_does_not_shuffle_unaffected_edges(spark, league):
    games = [(1, 2021), (2, 2022), (2, 2022), (3, None)]
    existing = [(1, 1, "A", 1.0), (1, 2, "A", 2.0), (1, 3, None, None)]
    incoming = [
        (2, 1, "A", 4.0),
        (2, 1, "A", 5.0),
        (2, 2, "A", None),
        (2, 4, None, 7.0),
    ]
    null_key_rows = [(2, None, "A", 9.0), (None, 2, "A", 9.0)]
    unaffected = [(3, player, "B", None) for player in range(10, 50)]
    data_dir = league(games, existing + incoming + null_key_rows + unaffected)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        edges = property_graph_upkeep(spark, data_dir)
        assert shuffled_rows(edges) < len(unaffected)
    assert_rows(
        edges,
        [
            ("1", "1", "plays_in", 1, 1, 1.0, None),
            ("2", "1", "plays_in", 1, 1, 2.0, None),
            ("3", "1", "plays_in", 1, 1, None, None),
            ("1", "2", "plays_in", 1, 0, 5.0, None),
            ("2", "2", "plays_in", 1, 0, None, None),
            ("4", "2", "plays_in", 1, 0, 7.0, None),
            ("2", "1", "shares_team", 2, 1, 2.0, 6.0),
            ("3", "1", "plays_against", 1, 1, None, 1.0),
            ("3", "2", "plays_against", 1, 1, None, 2.0),
            ("4", "1", "plays_against", 1, 0, 7.0, 5.0),
            ("4", "2", "plays_against", 1, 0, 7.0, None),
            *(
                (str(player_id), "3", "plays_in", 1, 1, None, None)
                for player_id in range(10, 50)
            ),
            *(
                (str(high_id), str(low_id), "shares_team", 1, 1, None, None)
                for high_id in range(10, 50)
                for low_id in range(10, high_id)
            ),
        ],
    )


def test_empty_batch_counts_all_games_as_previous(spark, league):
    edges = property_graph_upkeep(spark, league([(1, 2021)], [(1, 7, "A", 3.0)]))
    assert_rows(edges, [("7", "1", "plays_in", 1, 1, 3.0, None)])


def test_properties_are_parsed_only_after_edges_are_split(spark, league):
    data_dir = league([(2, 2022)], [(1, 7, "A", 3.0), (2, 7, "A", 4.0)])
    # Disable dynamic partition pruning, which makes one join side appear twice in the plan text.
    with setting(spark, "spark.sql.optimizer.dynamicPartitionPruning.enabled", "false"):
        plan = physical_plan(property_graph_upkeep(spark, data_dir))
    steps = re.findall(r"from_json|BroadcastHashJoin \[_word", plan)
    assert steps == ["from_json", "BroadcastHashJoin [_word"] * 3
