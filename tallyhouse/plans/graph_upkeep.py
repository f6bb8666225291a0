"""Incremental loading of new games into the stored property graph.

Player pairs are generated only for the new games. Every stored property is a sum, a maximum or a
set, so merging in the new games' aggregates gives the same result as a full load. Existing rows
unaffected by the new games are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.json_text import json_object
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.graphs import with_properties
from tallyhouse.operators.joins import Merge, split_by_bloom_filter, union_by_name
from tallyhouse.plans import graph
from tallyhouse.plans.graph import EDGE_KEY, EDGES, LAST_ADDED, VERTEX_KEY, VERTICES
from tallyhouse.scratch import staged
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.warehouse import Warehouse


def add_games(warehouse: Warehouse, games: DataFrame, game_details: DataFrame) -> None:
    """Add a batch of games and their box-score rows to the stored graph.

    All rows for a game must arrive in the same batch. Rows are skipped if their game already has
    box scores loaded, or if the game or player id is null. Each table is updated atomically,
    vertices first. If a load is interrupted between the two commits, only a retry of the same
    batch is accepted, which completes the edge update.
    """
    loaded_games = warehouse.read(EDGES).filter(F.col("edge_type") == "plays_in")
    loaded_games = loaded_games.select(
        F.col("object_identifier").try_cast("bigint").alias("game_id")
    )
    valid_details = game_details.filter(all_not_null("game_id", "player_id"))
    with staged(
        _filter_new_records(valid_details, loaded_games, "game_id")
    ) as new_details:
        vertex_batch_id, edge_batch_id = (
            warehouse.versions(table).current().notes.get(LAST_ADDED)
            for table in (VERTICES, EDGES)
        )
        batch_id = _fingerprint(new_details)
        if vertex_batch_id == edge_batch_id:
            _add_vertices(warehouse, games, new_details, batch_id)
        elif vertex_batch_id != batch_id:
            raise ValueError(
                "An earlier load of the graph was stopped; run that one again first"
            )
        if batch_id:
            _add_edges(warehouse, new_details, batch_id)


def _add_vertices(
    warehouse: Warehouse, games: DataFrame, new_details: DataFrame, batch_id: str | None
) -> None:
    existing_games = warehouse.read(VERTICES).filter(F.col("type") == "game")
    player_merge = _build_property_merge(
        graph.PLAYER_PROPERTIES, player_name=F.greatest, teams=_sorted_union
    )
    with warehouse.revising(VERTICES) as revision:
        revision.add(
            _filter_new_records(
                graph.build_game_vertices(games), existing_games, "identifier"
            )
        )
        if batch_id:
            revision.upsert(
                graph.build_player_vertices(new_details), VERTEX_KEY, player_merge
            )
            revision.notes[LAST_ADDED] = batch_id


def _add_edges(warehouse: Warehouse, new_details: DataFrame, batch_id: str) -> None:
    pair_merge, plays_on_merge = map(
        _build_property_merge, (graph.PLAYER_PAIR_PROPERTIES, graph.PLAYS_ON_PROPERTIES)
    )
    with warehouse.revising(EDGES) as revision:
        revision.add(graph.build_player_game_edges(new_details))
        revision.upsert(
            graph.build_player_player_edges(new_details), EDGE_KEY, pair_merge
        )
        if ("plays_on",) in revision.partitions:
            revision.upsert(
                graph.build_player_team_edges(new_details), EDGE_KEY, plays_on_merge
            )
        revision.notes[LAST_ADDED] = batch_id


def _filter_new_records(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    candidates, _ = split_by_bloom_filter(existing.select(key), incoming, [key])
    return incoming.join(candidates.distinct(), key, "left_anti").select(
        *incoming.columns
    )


def _fingerprint(df: DataFrame) -> str | None:
    """Return an order-independent hash of the rows, or None if there are no rows."""
    return df.agg(F.sum(F.xxhash64("*").cast("decimal(20)")).cast("string")).first()[0]


def _build_property_merge(properties: str, **unless_summed: Merge) -> dict[str, Merge]:
    """Build the merge rule for JSON objects with this schema, summing fields unless overridden."""
    merge_fns = (
        dict.fromkeys(StructType.fromDDL(properties).names, _null_safe_sum)
        | unless_summed
    )

    def merge_fields(old: Column, new: Column) -> Column:
        return json_object(
            *(fn(old[name], new[name]).alias(name) for name, fn in merge_fns.items())
        )

    def merge_json(*json_columns: Column) -> Column:
        # Pass the parsed JSON as lambda arguments so it is parsed once, not once per property.
        return F.zip_with(
            *(F.array(F.from_json(column, properties)) for column in json_columns),
            merge_fields,
        )[0]

    return {"properties": merge_json}


def _null_safe_sum(old: Column, new: Column) -> Column:
    return F.coalesce(old + new, old, new)


def _sorted_union(old: Column, new: Column) -> Column:
    return F.sort_array(F.array_union(old, new))


def property_graph_upkeep(
    spark: SparkSession, data_dir: str, season: int = 2022
) -> DataFrame:
    """Incrementally load ``season`` into a graph built from all other seasons.

    Returns all edges with their game counts before and after the load.
    """
    warehouse = Warehouse.scratch(spark)
    *facts, teams = read_raw_tables(spark, data_dir, "games", "game_details", "teams")
    season_game_ids = (
        facts[0].filter(F.col("season") == season).select("game_id").distinct()
    )
    initial_batch, incremental_batch = (
        [
            df.join(season_game_ids, "game_id", join_type).select(*df.columns)
            for df in facts
        ]
        for join_type in ("left_anti", "left_semi")
    )
    key = ["subject_identifier", "object_identifier", "edge_type"]
    properties = f"{graph.PLAYER_PAIR_PROPERTIES}, pts double"

    def parse_edges(df: DataFrame) -> DataFrame:
        parsed = with_properties(df, properties)
        return parsed.withColumn("num_games", F.coalesce("num_games", F.lit(1)))

    graph.load_graph(warehouse, *initial_batch, teams)
    versions = warehouse.versions(EDGES)
    edges_before = warehouse.read(EDGES)
    initial_folders = versions.current().folders
    add_games(warehouse, *incremental_batch)
    edges_after = warehouse.read(EDGES)
    written_edges = versions.rows({*versions.current().folders} - {*initial_folders})
    # Only edges whose subject played in a new game can have changed, so the rest skip the join.
    new_appearances = written_edges.filter(F.col("edge_type") == "plays_in")
    candidates, unchanged = map(
        parse_edges,
        split_by_bloom_filter(edges_after, new_appearances, ["subject_identifier"]),
    )
    previous_edges, _ = map(
        parse_edges,
        split_by_bloom_filter(edges_before, new_appearances, ["subject_identifier"]),
    )
    previous_games = F.col("num_games").alias("previous_games")
    all_edges = union_by_name(
        candidates.join(previous_edges.select(*key, previous_games), key, "left"),
        unchanged.select("*", previous_games),
    )
    return all_edges.select(
        *key,
        "num_games",
        F.zeroifnull("previous_games").alias("previous_games"),
        F.coalesce("subject_points", "pts").alias("subject_points"),
        "object_points",
    )
