"""Basketball players: a cumulative table with one snapshot per season, and its SCD Type 2 history.

Each snapshot stores a player's full career in one row, so career queries need no re-aggregation,
and an incremental load needs only the previous snapshot and the new season's rows. The history
stores one row per range of unchanged seasons, for point-in-time lookups.

Players are keyed by exact name. They appear in every snapshot from their first season on, and the
scoring class of their last active season is carried forward.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lifecycle import StateNames
from tallyhouse.functions.tiers import Tiers
from tallyhouse.operators.calendars import forward_fill
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.growth import compute_state_changes
from tallyhouse.operators.quality import AcceptedValues, primary_key
from tallyhouse.operators.ranking import first_per_key, order_desc_nulls_last
from tallyhouse.operators.scd import Type2History
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse

# Range of seasons covered by the tables, identified by start year.
FIRST_SEASON = 1996
LATEST_SEASON = 2022

# Exclusive lower bound on points per game for each scoring class.
SCORING_CLASSES = Tiers(above={"star": 20, "good": 15, "average": 10}, otherwise="bad")
# Player-specific labels for the lifecycle states.
CAREER_STATES = StateNames(
    new="New",
    retained="Continued Playing",
    resurrected="Returned from Retirement",
    churned="Retired",
    stale="Stayed Retired",
)
PROFILE = ("height", "college", "country", "draft_year", "draft_round", "draft_number")

CAREERS = CumulativeDimension(
    key="player_name",
    period="current_season",
    history="seasons",
    latest=(*PROFILE, "scoring_class"),
    idle="years_since_last_active",
)
STATUS_RUNS = Type2History(
    key="player_name",
    period="current_season",
    tracked=("scoring_class", "is_active"),
    start="start_season",
    end="end_season",
)
CLASS_RUNS = replace(
    STATUS_RUNS, tracked=("scoring_class",), start="start_date", end="end_date"
)
PROFILE_RUNS = replace(STATUS_RUNS, tracked=("height", "college", "country"))

PLAYERS = Table(
    "players",
    """player_name string, height string, college string, country string,
    draft_year string, draft_round string, draft_number string,
    seasons array<struct<season: int, gp: float, pts: float, reb: float, ast: float>>,
    scoring_class string, years_since_last_active int, is_active boolean, current_season int""",
    partition_by=("current_season",),
    rules=(
        *primary_key("player_name", "current_season"),
        AcceptedValues("scoring_class", SCORING_CLASSES.labels),
    ),
)
PLAYERS_SCD = Table(
    "players_scd",
    "player_name string, scoring_class string, start_date int, end_date int",
)
PLAYERS_HISTORY = Table(
    "players_history_scd",
    """player_name string, scoring_class string, is_active boolean,
    start_season int, end_season int, current_season int""",
    partition_by=("current_season",),
)


def deduplicate_player_seasons(player_seasons: DataFrame, through: int) -> DataFrame:
    """Deduplicate by player and season, keeping the row with the most points."""
    deduplicated = first_per_key(
        player_seasons.filter(F.col("season").between(FIRST_SEASON, through)),
        ["player_name", "season"],
        order_desc_nulls_last("pts", *player_seasons.columns),
    )
    return deduplicated.select(
        "player_name",
        *PROFILE,
        F.array(F.struct("season", "gp", "pts", "reb", "ast")).alias("seasons"),
        SCORING_CLASSES.classify(F.col("pts")).alias("scoring_class"),
        F.col("season").alias("current_season"),
    )


def compute_scoring_classes(player_seasons: DataFrame, through: int) -> DataFrame:
    """Compute the same classes as ``deduplicate_player_seasons``, using a max to avoid a sort."""
    return (
        player_seasons.filter(F.col("season").between(FIRST_SEASON, through))
        .groupBy("player_name", F.col("season").alias("current_season"))
        .agg(SCORING_CLASSES.classify(F.max("pts")).alias("scoring_class"))
    )


def build_player_statuses(player_seasons: DataFrame, through: int) -> DataFrame:
    """Return each player's scoring class and active flag for every season from their first."""
    classes = compute_scoring_classes(player_seasons, through)
    return forward_fill(classes, ["player_name"], "current_season", through)


def build_players_snapshot(player_seasons: DataFrame, season: int) -> DataFrame:
    """Build the cumulative snapshot for ``season`` from all seasons up to and including it."""
    return CAREERS.snapshot(deduplicate_player_seasons(player_seasons, season), season)


def seed_players(
    warehouse: Warehouse, player_seasons: DataFrame, season: int
) -> DataFrame:
    """Seed a season's snapshot from the full history, as the base for incremental loads."""
    return warehouse.seed(
        PLAYERS, season, build_players_snapshot(player_seasons, season)
    )


def advance_players(
    warehouse: Warehouse, player_seasons: DataFrame, season: int
) -> DataFrame:
    """Write a season's snapshot incrementally from the previous snapshot and that season's rows."""
    deduplicated = deduplicate_player_seasons(player_seasons, season)
    return warehouse.advance(
        PLAYERS, season, lambda prev: CAREERS.step(prev, deduplicated, season)
    )


def backfill_players(
    warehouse: Warehouse, player_seasons: DataFrame, through: int
) -> DataFrame:
    """Backfill every season's snapshot in one run.

    Unlike an incremental load, the backfill gives a player one profile for all seasons: the
    maximum value ever recorded in each column.
    """
    profiles = player_seasons.groupBy("player_name").agg(
        *(F.max(c).alias(c) for c in PROFILE)
    )
    deduplicated = (
        deduplicate_player_seasons(player_seasons, through)
        .drop(*PROFILE)
        .join(profiles, "player_name")
    )
    seasons = range(FIRST_SEASON, through + 1)
    warehouse.load_partitions(PLAYERS, seasons, CAREERS.backfill(deduplicated, through))
    return warehouse.read(PLAYERS)


def rebuild_players_scd(warehouse: Warehouse) -> DataFrame:
    """Rebuild the scoring class SCD table from all stored snapshots."""
    return warehouse.overwrite(
        PLAYERS_SCD, CLASS_RUNS.backfill(warehouse.read(PLAYERS))
    )


def backfill_player_history(
    warehouse: Warehouse, player_seasons: DataFrame, season: int
) -> DataFrame:
    """Backfill the SCD history of scoring class and activity as of ``season``."""
    history = STATUS_RUNS.backfill(build_player_statuses(player_seasons, season))
    return warehouse.seed(PLAYERS_HISTORY, season, history)


def update_player_history(warehouse: Warehouse, season: int) -> DataFrame:
    """Merge a season's stored snapshot into the previous season's SCD history."""
    snapshot = warehouse.read_partition(PLAYERS, season)
    return warehouse.advance(
        PLAYERS_HISTORY,
        season,
        lambda history: STATUS_RUNS.step(history, snapshot, season),
    )


def players_cumulative_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest season's snapshot incrementally from the previous stored snapshot."""
    warehouse = Warehouse.scratch(spark)
    seasons = read_raw(spark, data_dir, "player_seasons")
    seed_players(warehouse, seasons, LATEST_SEASON - 1)
    return advance_players(warehouse, seasons, LATEST_SEASON)


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cumulative players table and return every season's snapshot."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return backfill_players(Warehouse.scratch(spark), seasons, LATEST_SEASON)


def players_scd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD history of each player's scoring class from the stored snapshots."""
    warehouse = Warehouse.scratch(spark)
    backfill_players(
        warehouse, read_raw(spark, data_dir, "player_seasons"), LATEST_SEASON
    )
    return rebuild_players_scd(warehouse)


def players_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD history of scoring class and activity, excluding the latest season."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return backfill_player_history(Warehouse.scratch(spark), seasons, LATEST_SEASON - 1)


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD history of scoring class and activity after merging in the latest season."""
    warehouse = Warehouse.scratch(spark)
    seasons = read_raw(spark, data_dir, "player_seasons")
    run_concurrently(
        spark,
        lambda: backfill_player_history(warehouse, seasons, LATEST_SEASON - 1),
        lambda: seed_players(warehouse, seasons, LATEST_SEASON),
    )
    return update_player_history(warehouse, LATEST_SEASON)


def player_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest snapshot's history arrays into one row per player and active season."""
    snapshot = build_players_snapshot(
        read_raw(spark, data_dir, "player_seasons"), LATEST_SEASON
    )
    return CAREERS.entries(snapshot)


def player_improvement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's ratio of latest to first scoring average from the history arrays."""
    snapshot = build_players_snapshot(
        read_raw(spark, data_dir, "player_seasons"), LATEST_SEASON
    )
    improvement_ratio = CAREERS.latest_to_first("pts").alias(
        "ratio_most_recent_to_first"
    )
    return snapshot.select("player_name", improvement_ratio)


def player_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify players in each season as new, continuing, retired, returning or still retired."""
    classes = compute_scoring_classes(
        read_raw(spark, data_dir, "player_seasons"), LATEST_SEASON
    )
    states = compute_state_changes(
        classes, "player_name", "current_season", LATEST_SEASON, CAREER_STATES
    )
    return states.withColumnRenamed("state", "player_state")


def player_attribute_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD history of height, college and country directly from active seasons."""
    deduplicated = deduplicate_player_seasons(
        read_raw(spark, data_dir, "player_seasons"), LATEST_SEASON
    )
    return PROFILE_RUNS.backfill(deduplicated)
