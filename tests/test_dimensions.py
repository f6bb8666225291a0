"""Tests for cumulative dimensions, SCD Type 2 histories and the jobs that load them."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.scd import Type2History
from tallyhouse.plans import actors, players
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import read_raw
from tests.support import (
    assert_rows,
    data_files,
    get_executed_plan,
    collect_sorted_rows,
)

DIMENSION = CumulativeDimension(
    "id", "period", "entries", ("tier",), ("origin",), idle="idle"
)
HISTORY = Type2History("id", "period", ("value",), "start", "end")
SNAPSHOTS_SCHEMA = "id string, period int, value string"


@pytest.fixture
def activity(frame):
    return frame(
        "id string, period int, entries array<struct<score: double>>, tier string, origin string",
        [
            ("a", 1, [(0.0,)], "star", None),
            ("a", 4, [(15.0,), (8.0,)], "average", "north"),
            ("b", 2, [(None,)], "bad", "south"),
            ("b", 3, [(1.0,)], None, "west"),
            ("late", 5, [(1.0,)], "bad", None),
        ],
    )


def test_inactive_periods_carry_forward_tier_and_history(activity):
    snapshots = DIMENSION.backfill(activity, 4).filter("id = 'a'")
    assert_rows(
        snapshots.select("period", "tier", "idle", "is_active", F.size("entries")),
        [
            (1, "star", 0, True, 1),
            (2, "star", 1, False, 1),
            (3, "star", 2, False, 1),
            (4, "average", 0, True, 3),
        ],
    )


def test_incremental_and_point_in_time_snapshots_match_backfill(activity):
    backfill_rows = collect_sorted_rows(DIMENSION.backfill(activity, 4))
    incremental = DIMENSION.snapshot(activity, 0)
    for period in range(1, 5):
        incremental = checkpoint(DIMENSION.step(incremental, activity, period))
        expected = [row for row in backfill_rows if row[-1] == period]
        assert_rows(incremental, expected)
        assert_rows(DIMENSION.snapshot(activity, period), expected)
    assert_rows(
        incremental.select("id", "tier", "origin"),
        [("a", "average", "north"), ("b", "bad", "south")],
    )


def test_history_arrays_are_read_without_shuffle(activity):
    snapshot = checkpoint(DIMENSION.snapshot(activity, 4))
    ratios = snapshot.select("id", DIMENSION.latest_to_first("score"))
    assert_rows(ratios, [("a", 8.0), ("b", None)])
    assert "Exchange" not in get_executed_plan(ratios) + get_executed_plan(
        DIMENSION.entries(snapshot)
    )


def test_scoring_class_history_supports_bigint_seasons(frame):
    snapshots = frame(
        "player_name string, current_season bigint, scoring_class string",
        [
            ("p1", 2001, "Good"),
            ("p1", 2002, "Good"),
            ("p1", 2003, "Bad"),
            ("p2", 2003, "Bad"),
        ],
    )
    assert_rows(
        players.CLASS_RUNS.backfill(snapshots),
        [
            ("p1", "Good", 2001, 2002),
            ("p1", "Bad", 2003, 2003),
            ("p2", "Bad", 2003, 2003),
        ],
    )


def test_changes_to_and_from_null_open_new_scd_record(frame):
    snapshots = frame(
        SNAPSHOTS_SCHEMA,
        [("a", n, v) for n, v in enumerate([None, "A", None, None, "A"])],
    )
    assert_rows(
        HISTORY.backfill(snapshots),
        [("a", None, 0, 0), ("a", "A", 1, 1), ("a", None, 2, 3), ("a", "A", 4, 4)],
    )


def test_gap_closes_scd_record_only_with_split_on_gap(frame):
    snapshots = frame(SNAPSHOTS_SCHEMA, [("a", 1, "A"), ("a", 3, "A")])
    assert_rows(HISTORY.backfill(snapshots), [("a", "A", 1, 3)])
    split_history = HISTORY.backfill(snapshots, split_on_gap=True)
    assert_rows(split_history, [("a", "A", 1, 1), ("a", "A", 3, 3)])


def test_incremental_scd_extends_closes_retains_and_opens_records(frame):
    history = frame(
        "id string, value string, start int, end int", [(k, "X", 1, 2) for k in "abc"]
    )
    snapshot = frame(SNAPSHOTS_SCHEMA, [("a", 3, "X"), ("b", 3, "Y"), ("d", 3, "X")])
    assert_rows(
        HISTORY.step(history, snapshot, 3),
        [
            ("a", "X", 1, 3),
            ("b", "X", 1, 2),
            ("b", "Y", 3, 3),
            ("c", "X", 1, 2),
            ("d", "X", 3, 3),
        ],
    )


def test_incremental_scd_matches_backfill_on_sparse_snapshots(frame):
    rng = random.Random(1)
    rows = [
        (str(key), n, rng.choice(["A", "A", None]))
        for key in range(40)
        for n in range(4)
    ]
    snapshots = frame(SNAPSHOTS_SCHEMA, rng.sample(rows, 120))
    history = HISTORY.backfill(snapshots.limit(0))
    for n in range(4):
        history = checkpoint(
            HISTORY.step(history, snapshots.filter(F.col("period") == n), n)
        )
    assert_rows(
        history, collect_sorted_rows(HISTORY.backfill(snapshots, split_on_gap=True))
    )


def test_incremental_players_load_starts_from_empty_table_and_is_idempotent(
    spark, warehouse, data_dir
):
    seasons = read_raw(spark, data_dir, "player_seasons")
    players.advance_players(warehouse, seasons, 1996)
    first_season_files = data_files(warehouse.folder(players.PLAYERS))
    expected = collect_sorted_rows(
        players.PLAYERS.conform(players.build_players_snapshot(seasons, 1997))
    )
    for _ in range(2):
        assert_rows(players.advance_players(warehouse, seasons, 1997), expected)
    assert first_season_files < data_files(warehouse.folder(players.PLAYERS))


def test_players_table_rejects_duplicate_keys_and_unknown_classes(
    spark, warehouse, data_dir
):
    seasons = read_raw(spark, data_dir, "player_seasons")
    snapshot = checkpoint(players.build_players_snapshot(seasons, 1996))
    with pytest.raises(
        PySparkException, match=r"players breaks unique\(player_name, current_"
    ):
        warehouse.load_partition(players.PLAYERS, 1996, snapshot.union(snapshot))
    with pytest.raises(
        PySparkException, match=r"players breaks allowed_values\(scoring_class\)"
    ):
        warehouse.seed(
            players.PLAYERS, 1996, snapshot.withColumn("scoring_class", F.lit("great"))
        )


def test_actor_history_updates_incrementally_from_stored_snapshots(
    spark, warehouse, data_dir
):
    films = read_raw(spark, data_dir, "actor_films").filter("film_year >= 2020")
    for year in (2020, 2021):
        actors.update_actors(warehouse, films, year)
        history = actors.update_actor_history(warehouse, year)
    expected = actors.STATUS_RUNS.backfill(actors.build_actor_statuses(films, 2021))
    assert_rows(history.drop("current_year"), collect_sorted_rows(expected))
    assert warehouse.complete_partitions(actors.ACTORS_HISTORY) == {2020, 2021}
