"""Online matches: three tables co-bucketed by match ID, with their aggregates and leaderboards.

Details and medals are always joined to their match, so bucketing performs that shuffle once, at
load time. Orphan rows with an unknown match ID are stored but excluded from all aggregates.
"""

import logging
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.joins import attach, join_dimension, union_by_name
from tallyhouse.operators.quality import primary_key
from tallyhouse.operators.ranking import (
    order_desc_nulls_last,
    order_asc_nulls_last,
    top_k_per_key,
)
from tallyhouse.session import setting, run_concurrently
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.raw import SCHEMAS, read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = ("matches", "match_details", "match_medals")
SPREE_MEDAL = "Killing Spree"
# When disabled, a join on match and player can reuse the match ID bucketing without a shuffle.
SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


class MatchTables(NamedTuple):
    """The three match tables, which share a bucket count so they join without a shuffle."""

    matches: Table
    details: Table
    medals: Table

    @classmethod
    def declare(cls, buckets: int = 16, *, by_day: bool = True) -> "MatchTables":
        """Define the tables. Joins run one task per bucket, so size ``buckets`` for the cluster.

        ``by_day`` also partitions the matches by completion day. This speeds up daily reads, but
        only increases the file count for full-history reports.
        """
        matches, details, medals = (
            Table(
                f"{name}_bucketed",
                SCHEMAS[name],
                bucket_by=("match_id",),
                buckets=buckets,
            )
            for name in RAW_TABLES
        )
        matches = replace(
            matches,
            columns=f"{matches.columns}, completion_day date",
            partition_by=("completion_day",) if by_day else (),
        )
        return cls(matches, details, medals)


BUCKETED = MatchTables.declare()
BUCKETED_FOR_HISTORY = MatchTables.declare(by_day=False)

PLAYER_TOTALS = Table(
    "match_player_totals",
    """player_gamertag string, playlist_id string, mapid string, num_matches bigint,
    total_kills bigint, total_deaths bigint, avg_kills double, total_medals bigint""",
)
MEDALS = Table(
    "medals", "medal_id bigint, medal_name string", rules=primary_key("medal_id")
)
MAPS = Table("maps", "mapid string, map_name string", rules=primary_key("mapid"))
MEDALS_BY_MAP = Table(
    "match_medals_by_map",
    """mapid string, map_name string, medal_id bigint, medal_name string, total_medals bigint,
    num_matches bigint, num_players bigint, avg_kills double""",
)
DASHBOARD = Table(
    "match_dashboard_extract",
    """completion_day date, playlist_id string, mapid string, is_team_game boolean,
    num_matches bigint, num_players bigint, total_kills bigint, total_deaths bigint,
    total_medals bigint""",
)


def with_completion_day(matches: DataFrame) -> DataFrame:
    """Add the UTC date on which each match was completed."""
    completed_at = F.col("completion_date").cast("timestamp")
    return matches.withColumn("completion_day", utc_date(completed_at))


def aggregate_player_totals(
    matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    """Aggregate matches, kills, deaths and medals by player, playlist and map.

    Medals are pre-aggregated by match and player to avoid join fan-out on the detail rows.
    """
    join_keys = ["match_id", "player_gamertag"]
    player_match_medals = medals.groupBy(*join_keys).agg(
        F.sum("medal_count").alias("medals")
    )
    return (
        details.join(player_match_medals, join_keys, "left")
        .join(matches, "match_id")
        .groupBy("player_gamertag", "playlist_id", "mapid")
        .agg(
            F.count("*").alias("num_matches"),
            F.sum("player_total_kills").alias("total_kills"),
            F.sum("player_total_deaths").alias("total_deaths"),
            F.avg("player_total_kills").alias("avg_kills"),
            F.zeroifnull(F.sum("medals")).alias("total_medals"),
        )
    )


def build_leaderboards(
    matches: DataFrame, details: DataFrame, medals: DataFrame, places: int = 1
) -> DataFrame:
    """Return the top ``places`` entries for four metrics, each aggregated at its own grain."""
    sprees = (
        medals.filter(F.col("medal_name") == SPREE_MEDAL)
        .groupBy("match_id")
        .agg(F.sum("medal_count").alias("sprees"))
    )
    player_scores = (
        details.join(matches, "match_id", "left_semi")
        .groupBy(F.col("player_gamertag").alias("winner"))
        .agg(F.avg("player_total_kills").alias("avg_kills"))
    )
    playlist_scores = matches.groupBy(F.col("playlist_id").alias("winner")).agg(
        F.count("*").alias("top_playlist")
    )
    map_scores = (
        matches.join(sprees, "match_id", "left")
        .groupBy(F.col("mapid").alias("winner"))
        .agg(
            F.max("map_name").alias("map_name"),
            F.count("*").alias("top_map"),
            F.sum("sprees").alias("killing_spree_map"),
        )
    )
    candidates = union_by_name(player_scores, playlist_scores, map_scores).unpivot(
        ["winner", "map_name"], None, "question", "score"
    )
    ranked = top_k_per_key(
        candidates.filter(all_not_null("winner", "score")),
        ["question"],
        order_desc_nulls_last("score") + order_asc_nulls_last("winner"),
        places,
    )
    return ranked.select("question", "rank", "winner", "map_name", "score")


def aggregate_medal_totals(
    matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    """Aggregate medals earned, distinct matches and players, and average kills by map and medal.

    A player has one row per match and medal, so their kills are counted once in the average.
    """
    return (
        medals.join(details, ["match_id", "player_gamertag"], "left")
        .join(matches, "match_id")
        .groupBy("mapid", "medal_id")
        .agg(
            F.zeroifnull(F.sum("medal_count")).alias("total_medals"),
            F.count_distinct("match_id").alias("num_matches"),
            F.count_distinct("player_gamertag").alias("num_players"),
            F.avg("player_total_kills").alias("avg_kills"),
        )
    )


def aggregate_dashboard_totals(
    matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    """Aggregate matches, players, kills, deaths and medals by day, playlist, map and team mode.

    The three inputs are unioned rather than joined to avoid double counting.
    """
    medals_per_match = medals.groupBy("match_id").agg(
        F.sum("medal_count").alias("medals")
    )
    facts = union_by_name(
        matches.select("match_id", F.lit(1).alias("match")), details, medals_per_match
    )
    return (
        attach(facts, with_completion_day(matches), ["match_id"])
        .groupBy("completion_day", "playlist_id", "mapid", "is_team_game")
        .agg(
            F.count("match").alias("num_matches"),
            F.count_distinct("player_gamertag").alias("num_players"),
            F.zeroifnull(F.sum("player_total_kills")).alias("total_kills"),
            F.zeroifnull(F.sum("player_total_deaths")).alias("total_deaths"),
            F.zeroifnull(F.sum("medals")).alias("total_medals"),
        )
    )


def _write_bucketed(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    rows = table.conform(rows)
    bucket_id = table.bucket_id()
    if table.partition_by:
        # Match IDs are unique, so even the largest daily partition is spread evenly across buckets.
        num_partitions = max(
            table.buckets, warehouse.spark.sparkContext.defaultParallelism
        )
        rows = rows.repartition(num_partitions, *table.partition_by, bucket_id)
    else:
        # Rebalancing writes one file per bucket, but splits a skewed bucket across tasks.
        rows = rows.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket")
    warehouse.create(table, replace=True)
    return warehouse.overwrite(table, rows)


def load_bucketed(
    warehouse: Warehouse, tables: MatchTables, matches: DataFrame, *child_dfs: DataFrame
) -> list[DataFrame]:
    """Create and load the matches table and, if provided, the details and medals tables."""
    inputs = zip(tables, [with_completion_day(matches), *child_dfs], strict=False)
    writes = (partial(_write_bucketed, warehouse, table, df) for table, df in inputs)
    return run_concurrently(warehouse.spark, *writes)


def load_matches(
    warehouse: Warehouse,
    matches: DataFrame,
    match_details: DataFrame,
    match_medals: DataFrame,
    tables: MatchTables = BUCKETED,
) -> DataFrame:
    """Load the three bucketed tables and return the row, match, bucket and file counts of each."""
    bucketed_dfs = load_bucketed(
        warehouse, tables, matches, match_details, match_medals
    )

    def summarize_table(table: Table, rows: DataFrame) -> DataFrame:
        num_files = warehouse.file_stats(table).first().num_files
        log.info("%s has %d files", table.name, num_files)
        return rows.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("match_id").alias("num_matches"),
            F.lit(warehouse.declared_buckets(table)).alias("num_buckets"),
            F.lit(num_files).alias("num_files"),
        )

    return union_by_name(*map(summarize_table, tables, bucketed_dfs))


def load_match_files(
    warehouse: Warehouse,
    path: str,
    tables: MatchTables = BUCKETED,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Load the three bucketed tables from ``<path>/<name>.csv``, inferring column types."""
    options = {"infer_types": True, "quoted_line_breaks": quoted_line_breaks}
    inputs = (
        read_csv(warehouse.spark, f"{path}/{name}.csv", **options)
        for name in RAW_TABLES
    )
    return load_matches(warehouse, *inputs, tables)


def _read_for_join(
    warehouse: Warehouse, matches: Table, *child_tables: Table
) -> list[DataFrame]:
    """Read the tables for a shuffle-free bucketed join.

    If a bucket is skewed enough to cause a straggler task, bucketing is ignored. The join then
    falls back to a shuffle, which lets Spark split the skewed match across tasks.
    """
    use_buckets = not warehouse.has_hot_bucket(*child_tables)
    return [
        warehouse.read(table, by_bucket=use_buckets)
        for table in (matches, *child_tables)
    ]


def read_match_details_for_day(
    warehouse: Warehouse, day: date, tables: MatchTables = BUCKETED
) -> DataFrame:
    """Join a day's matches to their player details, reading only that day's matches partition."""
    matches, details = _read_for_join(warehouse, tables.matches, tables.details)
    day_matches = matches.filter(F.col("completion_day") == day).select(
        "match_id", "is_team_game", "playlist_id", "completion_date"
    )
    return details.join(day_matches, "match_id")


def load_player_totals(
    warehouse: Warehouse, tables: MatchTables = BUCKETED
) -> DataFrame:
    """Overwrite the totals per player, playlist and map from the bucketed tables."""
    totals = aggregate_player_totals(*_read_for_join(warehouse, *tables))
    with setting(warehouse.spark, SHUFFLE_BY_ALL_KEYS, "false"):
        return warehouse.overwrite(PLAYER_TOTALS, totals)


def load_match_dimensions(
    warehouse: Warehouse,
    medals_path: str | None = None,
    maps_path: str | None = None,
    tables: MatchTables = BUCKETED,
) -> None:
    """Overwrite the medal and map dimensions from the given Parquet paths or else the fact tables.

    Rows are deduplicated by ID, keeping the lexicographically greatest name.
    """

    def load_dimension(dimension: Table, path: str | None, fact_table: Table) -> None:
        key, name = dimension.schema.names
        source_df = (
            warehouse.spark.read.parquet(path) if path else warehouse.read(fact_table)
        )
        deduplicated_df = (
            source_df.filter(F.isnotnull(key)).groupBy(key).agg(F.max(name).alias(name))
        )
        warehouse.overwrite(dimension, deduplicated_df)

    run_concurrently(
        warehouse.spark,
        partial(load_dimension, MEDALS, medals_path, tables.medals),
        partial(load_dimension, MAPS, maps_path, tables.matches),
    )


def load_medals_by_map(
    warehouse: Warehouse, tables: MatchTables = BUCKETED
) -> DataFrame:
    """Overwrite the totals per map and medal, enriched with names from the dimension tables."""
    totals = aggregate_medal_totals(*_read_for_join(warehouse, *tables))
    for dimension in (MEDALS, MAPS):
        totals = join_dimension(
            totals, warehouse.read(dimension), dimension.schema.names[0]
        )
    with setting(warehouse.spark, SHUFFLE_BY_ALL_KEYS, "false"):
        return warehouse.overwrite(MEDALS_BY_MAP, totals)


def rank_matches(
    warehouse: Warehouse, places: int = 1, tables: MatchTables = BUCKETED
) -> DataFrame:
    """Return the top players, playlists and maps from the bucketed tables."""
    return build_leaderboards(*_read_for_join(warehouse, *tables), places)


def load_match_dashboard(
    warehouse: Warehouse,
    matches: DataFrame,
    match_details: DataFrame,
    match_medals: DataFrame,
) -> DataFrame:
    """Overwrite the extract that the match dashboard reads."""
    return warehouse.overwrite(
        DASHBOARD, aggregate_dashboard_totals(matches, match_details, match_medals)
    )


def _build_bucketed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_bucketed(
        warehouse, BUCKETED_FOR_HISTORY, *read_raw_tables(spark, data_dir, *RAW_TABLES)
    )
    return warehouse


def matches_bucketed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables and report the row, distinct match and bucket counts of each."""
    inputs = read_raw_tables(spark, data_dir, *RAW_TABLES)
    return load_matches(Warehouse.scratch(spark), *inputs).drop("num_files")


def matches_day_details(
    spark: SparkSession, data_dir: str, day: date = date(2016, 1, 1)
) -> DataFrame:
    """Return one day's matches with their player details from the bucketed tables."""
    warehouse = Warehouse.scratch(spark)
    load_bucketed(
        warehouse,
        BUCKETED,
        *read_raw_tables(spark, data_dir, "matches", "match_details"),
    )
    return read_match_details_for_day(warehouse, day)


def match_star_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per player, playlist and map from the three bucketed tables."""
    return load_player_totals(
        _build_bucketed_warehouse(spark, data_dir), BUCKETED_FOR_HISTORY
    )


def match_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best average kills, most played playlist and map, and the map with most killing sprees."""
    warehouse = _build_bucketed_warehouse(spark, data_dir)
    return rank_matches(warehouse, tables=BUCKETED_FOR_HISTORY).drop("rank")


def match_medals_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per map and medal, with names from the medal and map dimensions."""
    warehouse = _build_bucketed_warehouse(spark, data_dir)
    load_match_dimensions(warehouse, tables=BUCKETED_FOR_HISTORY)
    return load_medals_by_map(warehouse, BUCKETED_FOR_HISTORY)


def match_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match dashboard extract, aggregated by day, playlist, map and team mode."""
    return load_match_dashboard(
        Warehouse.scratch(spark), *read_raw_tables(spark, data_dir, *RAW_TABLES)
    )
