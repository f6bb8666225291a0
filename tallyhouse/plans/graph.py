"""The basketball property graph of games, players, teams and their relationships.

All vertex types share one table and all edge types share another, so adding a type requires no
schema change. Edges are built from box scores deduplicated by player and game. Player vertices
aggregate all box-score rows, including duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import nearest_int, safe_divide
from tallyhouse.operators.connectivity import (
    find_max_degree_member,
    connected_components,
    compute_hop_distances,
)
from tallyhouse.operators.graphs import (
    to_edges,
    to_vertices,
    generate_member_pairs,
    with_properties,
)
from tallyhouse.operators.joins import attach, union_by_name
from tallyhouse.operators.quality import AcceptedValues, primary_key
from tallyhouse.operators.ranking import first_per_key, order_asc_nulls_last
from tallyhouse.plans.games import get_player_appearances, deduplicate_games
from tallyhouse.scratch import checkpoint
from tallyhouse.session import SHUFFLE_PARTITIONS_SETTING, run_concurrently
from tallyhouse.sources.raw import read_raw, read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

# Allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
PLAYER_PAIR_TYPES = ("plays_against", "shares_team")
EDGE_TYPES = (*PLAYER_PAIR_TYPES, "plays_in", "plays_on")

# JSON property schemas for each type.
GAME_PROPERTIES = "pts_home double, pts_away double, winning_team bigint"
PLAYER_PROPERTIES = "player_name string, number_of_games bigint, total_points double, teams array<bigint>"
PLAYS_IN_PROPERTIES = (
    "start_position string, pts double, team_id bigint, team_abbreviation string"
)
PLAYS_ON_PROPERTIES = "num_games bigint"
PLAYER_PAIR_PROPERTIES = "num_games bigint, subject_points double, object_points double"
TEAM_FIELDS = ("abbreviation", "nickname", "city", "arena", "year_founded")

VERTEX_KEY = ("identifier", "type")
EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)
# Table metadata key identifying the latest incremental batch of games since the last full load.
LAST_ADDED = "last_added"

VERTICES = Table(
    "vertices",
    "identifier string, type string, properties string",
    partition_by=("type",),
    rules=(*primary_key(*VERTEX_KEY), AcceptedValues("type", VERTEX_TYPES)),
    versioned=True,
)
EDGES = Table(
    "edges",
    """subject_identifier string, subject_type string, object_identifier string,
    object_type string, edge_type string, properties string""",
    partition_by=("edge_type",),
    rules=(
        # Put the partition column first so the write reuses the primary key check's sort.
        *primary_key("edge_type", *EDGE_KEY[:-1]),
        AcceptedValues("subject_type", VERTEX_TYPES),
        AcceptedValues("object_type", VERTEX_TYPES),
        AcceptedValues("edge_type", EDGE_TYPES),
    ),
    versioned=True,
)
TEAM_VERTICES = Table(
    "team_vertices", "identifier bigint, type string, properties map<string, string>"
)


def _cast_double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def deduplicate_teams(teams: DataFrame) -> DataFrame:
    """Keep the first loaded row for each team."""
    first_loaded = first_per_key(teams, ["team_id"], order_asc_nulls_last("load_seq"))
    return first_loaded.withColumnRenamed("yearfounded", "year_founded")


def build_team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team, with its names, location and founding year."""
    return to_vertices(deduplicate_teams(teams), "team_id", "team", *TEAM_FIELDS)


def build_game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game with both scores. Visitors win unless a home win is recorded."""
    home_won = F.col("home_team_wins") == 1
    winner = F.when(home_won, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    properties = (
        _cast_double("pts_home"),
        _cast_double("pts_away"),
        winner.alias("winning_team"),
    )
    return to_vertices(deduplicate_games(games), "game_id", "game", *properties)


def build_player_vertices(game_details: DataFrame) -> DataFrame:
    """Build one vertex per player by aggregating all their box-score rows, including duplicates."""
    career_stats = game_details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count("*").alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"),
    )
    return to_vertices(
        career_stats, "player_id", "player", *career_stats.drop("player_id").columns
    )


def build_player_game_edges(game_details: DataFrame) -> DataFrame:
    """Build a ``plays_in`` edge from each player to each game they are listed in."""
    appearances = get_player_appearances(
        game_details, "team_id", "team_abbreviation", "start_position"
    )
    properties = ("start_position", _cast_double("pts"), "team_id", "team_abbreviation")
    return to_edges(
        appearances,
        ("player_id", "player"),
        "plays_in",
        ("game_id", "game"),
        *properties
    )


def build_player_team_edges(game_details: DataFrame) -> DataFrame:
    """Build a ``plays_on`` edge from each player to each of their teams."""
    game_counts = (
        game_details.filter(all_not_null("player_id", "team_id"))
        .groupBy("player_id", "team_id")
        .agg(F.count_distinct("game_id").alias("num_games"))
    )
    return to_edges(
        game_counts,
        ("player_id", "player"),
        "plays_on",
        ("team_id", "team"),
        "num_games",
    )


def build_player_player_edges(game_details: DataFrame) -> DataFrame:
    """Build one edge per edge type and pair of players who shared a game, from higher to lower id.

    Only per-task partial aggregates are shuffled. They are repartitioned by the ids cast to their
    stored string type, so the primary key check needs no additional shuffle.
    """
    same_team = F.col("subject.team_abbreviation") == F.col("object.team_abbreviation")
    subtotals = (
        generate_member_pairs(
            get_player_appearances(game_details, "team_abbreviation"),
            "game_id",
            "player_id",
        )
        .groupBy(
            "task",
            F.col("subject.player_id").alias("subject_id"),
            F.col("object.player_id").alias("object_id"),
            same_team.alias("same_side"),
        )
        .agg(
            F.count("*").alias("num_games"),
            F.sum("subject.pts").alias("subject_points"),
            F.sum("object.pts").alias("object_points"),
        )
    )
    endpoints = [
        F.col(name).cast("string").alias(name) for name in ("subject_id", "object_id")
    ]
    edge_type = (
        F.when(F.col("same_side"), "shares_team")
        .otherwise("plays_against")
        .alias("way")
    )
    properties = ("num_games", "subject_points", "object_points")
    # Set the partition count explicitly, or AQE would coalesce the small subtotal partitions.
    num_partitions = int(game_details.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    totals = (
        subtotals.repartition(num_partitions, *endpoints)
        .groupBy(*endpoints, edge_type)
        .agg(*(F.sum(name).alias(name) for name in properties))
    )
    source = ("subject_id", "player")
    target = ("object_id", "player")
    return to_edges(totals, source, F.col("way"), target, *properties)


def _select_subject_players(vertices: DataFrame) -> DataFrame:
    players = with_properties(
        vertices.filter(F.col("type") == "player"), PLAYER_PROPERTIES
    )
    return players.withColumnRenamed("identifier", "subject_identifier").drop(
        "properties"
    )


def compute_max_points(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the maximum points on any ``plays_in`` edge per player name, highest first."""
    per_player = (
        with_properties(edges.filter(F.col("edge_type") == "plays_in"), "pts double")
        .groupBy("subject_identifier")
        .agg(F.max("pts").alias("pts"))
    )
    return (
        per_player.join(_select_subject_players(vertices), "subject_identifier")
        .groupBy("player_name")
        .agg(nearest_int(F.max("pts")).alias("max_pts"))
        .orderBy(F.desc_nulls_last("max_pts"), "player_name")
    )


def compute_pair_metrics(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Enrich each player-to-player edge with the subject's career games per point."""
    pairs = edges.filter(F.col("edge_type").isin(*PLAYER_PAIR_TYPES))
    career_stats = _select_subject_players(vertices).select(
        "subject_identifier",
        "player_name",
        safe_divide(F.col("number_of_games"), F.col("total_points")).alias(
            "games_per_point"
        ),
    )
    joined = attach(
        with_properties(pairs, PLAYER_PAIR_PROPERTIES),
        career_stats,
        ["subject_identifier"],
    )
    return joined.select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        "player_name",
        "games_per_point",
        "subject_points",
        "num_games",
    )


def load_team_vertices(warehouse: Warehouse, teams: DataFrame) -> DataFrame:
    """Overwrite the team vertices table, which stores properties as a string map."""
    values = F.array(*(F.col(name).cast("string") for name in TEAM_FIELDS))
    vertices = deduplicate_teams(teams).select(
        F.col("team_id").alias("identifier"),
        F.lit("team").alias("type"),
        F.map_from_arrays(F.lit(list(TEAM_FIELDS)), values).alias("properties"),
    )
    return warehouse.overwrite(TEAM_VERTICES, vertices)


def load_graph(
    warehouse: Warehouse,
    games: DataFrame,
    game_details: DataFrame,
    teams: DataFrame,
    with_team_edges: bool = False,
) -> DataFrame:
    """Load all vertices and edges, and return the stored row count for each type.

    The tables are partitioned by type, so reloading a type overwrites only its partition.
    """
    vertices = [
        build_player_vertices(game_details),
        build_team_vertices(teams),
        build_game_vertices(games),
    ]
    edges = {
        PLAYER_PAIR_TYPES: build_player_player_edges(game_details),
        ("plays_in",): build_player_game_edges(game_details),
    }
    if with_team_edges:
        edges[("plays_on",)] = build_player_team_edges(game_details)

    def load_table(
        table: Table, dfs_by_types: Mapping[Sequence[str], DataFrame]
    ) -> DataFrame:
        with warehouse.revising(table) as revision:
            revision.notes.pop(LAST_ADDED, None)
            # Write separately: a union would reshuffle the player pairs for the primary key check.
            for types, df in dfs_by_types.items():
                revision.take((name,) for name in types)
                revision.add(df)
        counts = (
            warehouse.read(table)
            .groupBy(F.lit(table.name), *table.partition_by)
            .count()
        )
        return counts.toDF("table_name", "type", "row_count")

    vertex_counts, edge_counts = run_concurrently(
        warehouse.spark,
        lambda: load_table(VERTICES, {VERTEX_TYPES: union_by_name(*vertices)}),
        lambda: load_table(EDGES, edges),
    )
    return vertex_counts.unionByName(edge_counts)


def query_max_points(warehouse: Warehouse) -> DataFrame:
    """Query the stored graph for the highest single-game score per player name."""
    return compute_max_points(warehouse.read(VERTICES), warehouse.read(EDGES))


def query_pair_metrics(warehouse: Warehouse) -> DataFrame:
    """Query the stored graph for player-to-player edges with the subject's games per point."""
    return compute_pair_metrics(warehouse.read(VERTICES), warehouse.read(EDGES))


def _write_and_read_back(
    table: Table, types: Sequence[str], df: DataFrame, properties: str
) -> DataFrame:
    """Write the given types to a scratch warehouse and read them back with parsed properties."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.load_partitions(table, types, df)
    return with_properties(warehouse.read(table), properties)


def team_vertex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return one vertex per team, with its properties as a string map."""
    return load_team_vertices(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "teams")
    )


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the game vertices, with both scores and the winner."""
    vertices = build_game_vertices(read_raw(spark, data_dir, "games"))
    return _write_and_read_back(VERTICES, ["game"], vertices, GAME_PROPERTIES)


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player vertices, with name, games, points and teams."""
    vertices = build_player_vertices(read_raw(spark, data_dir, "game_details"))
    return _write_and_read_back(VERTICES, ["player"], vertices, PLAYER_PROPERTIES)


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player-to-game edges."""
    edges = build_player_game_edges(read_raw(spark, data_dir, "game_details"))
    return _write_and_read_back(EDGES, ["plays_in"], edges, PLAYS_IN_PROPERTIES)


def player_team_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player-to-team edges."""
    edges = build_player_team_edges(read_raw(spark, data_dir, "game_details"))
    return _write_and_read_back(EDGES, ["plays_on"], edges, PLAYS_ON_PROPERTIES)


def player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the teammate and opponent edges, with games and points."""
    edges = build_player_player_edges(read_raw(spark, data_dir, "game_details"))
    return _write_and_read_back(EDGES, PLAYER_PAIR_TYPES, edges, PLAYER_PAIR_PROPERTIES)


def property_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full graph and return the vertex and edge counts by type."""
    inputs = read_raw_tables(spark, data_dir, "games", "game_details", "teams")
    return load_graph(Warehouse.scratch(spark), *inputs)


def graph_player_max_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest single-game score per player name by traversing the graph's edges."""
    details = read_raw(spark, data_dir, "game_details")
    return compute_max_points(
        build_player_vertices(details), build_player_game_edges(details)
    )


def graph_neighbor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject's games per point and the pair's totals for each player-to-player edge."""
    details = read_raw(spark, data_dir, "game_details")
    return compute_pair_metrics(
        build_player_vertices(details), build_player_player_edges(details)
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    appearances = get_player_appearances(
        read_raw(spark, data_dir, "game_details"), "team_abbreviation"
    )
    roster_key = F.when(
        F.isnotnull("team_abbreviation"), F.struct("game_id", "team_abbreviation")
    )
    components = connected_components(
        appearances.select(roster_key, "player_id").toDF("group", "member")
    )
    return components.withColumnRenamed("member", "player_id")


def player_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's hop distance from the player with the most neighbors."""
    details = read_raw(spark, data_dir, "game_details").filter(
        all_not_null("game_id", "player_id")
    )
    rosters = checkpoint(
        details.select("game_id", "player_id").toDF("group", "member").distinct()
    )
    source = find_max_degree_member(rosters)
    return compute_hop_distances(rosters, source).select(
        F.col("member").alias("player_id"),
        F.lit(source).cast("bigint").alias("source_player_id"),
        "hops",
    )
