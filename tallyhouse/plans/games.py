"""Box scores: the game fact table, plus reports on totals, leaders and streaks.

Both raw tables contain duplicate keys, because games are loaded twice and box-score rows are
corrected. Deduplication keeps the earliest row for a game and the highest-scoring row for a
box-score key. The remaining columns break ties, so results do not depend on input row order.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import clock_minutes, nearest_int
from tallyhouse.operators.joins import attach
from tallyhouse.operators.quality import (
    NotNull,
    first_violated_rule,
    find_duplicate_keys,
)
from tallyhouse.operators.ranking import (
    first_per_key,
    order_desc_nulls_last,
    order_asc_nulls_last,
)
from tallyhouse.operators.rollups import LEVEL_COLUMN, aggregate_grouping_sets
from tallyhouse.operators.sequences import (
    compute_max_rolling_count,
    compute_longest_streak,
)
from tallyhouse.plans import players
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import SCHEMAS, read_raw, read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LINE_KEY = ("game_id", "team_id", "player_id")
GAME_ORDER = ("game_date_est", "game_id")
LEVELS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team": ("team_id",),
}
# Absence reason codes that appear in a box-score row's comment.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}
# Box-score columns stored as integers in the fact table.
COUNTED_MEASURES = "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()

GAME_FACTS = Table(
    "fct_game_details",
    f"""dim_game_id bigint, dim_game_date date, dim_season int, dim_team_id bigint,
    dim_player_id bigint, dim_player_name string, dim_start_position string,
    dim_is_playing_at_home boolean, dim_did_not_play boolean, dim_did_not_dress boolean,
    dim_not_with_team boolean, m_minutes double,
    {", ".join(f"m_{name} int" for name in COUNTED_MEASURES)}""",
)
REJECTED_LINES = Table(
    "fct_game_details_rejected", f"reason string, {SCHEMAS['game_details']}"
)
SAME_DAY_LINES = Table(
    "fct_game_details_same_day",
    "dim_game_date date, dim_team_id bigint, dim_player_id bigint, row_count bigint",
)


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Keep the earliest-dated row per game by sorting on all columns in schema order."""
    return first_per_key(games, ["game_id"], order_asc_nulls_last(*games.columns))


def deduplicate_game_details(
    game_details: DataFrame, key: Sequence[str], *columns: str
) -> DataFrame:
    """Keep the highest-scoring row per ``key``, breaking ties descending in schema order.

    Returns the key, ``pts`` and ``columns``. Columns after the last requested one could only
    break ties between rows with identical output, so they are not read.
    """
    all_columns = game_details.columns
    tiebreakers = all_columns[: max(map(all_columns.index, columns), default=-1) + 1]
    order = order_desc_nulls_last(
        "pts", *(name for name in tiebreakers if name not in key)
    )
    output_columns = [name for name in all_columns if name in {*key, "pts", *columns}]
    return first_per_key(game_details, key, order).select(*output_columns)


def get_player_appearances(game_details: DataFrame, *columns: str) -> DataFrame:
    """Apply ``deduplicate_game_details`` per non-null game and player, regardless of team."""
    key = ("game_id", "player_id")
    return deduplicate_game_details(
        game_details.filter(all_not_null(*key)), key, *columns
    )


def team_won() -> Column:
    """Return whether ``team_id`` won, for a box-score row joined to its game."""
    result = F.col("home_team_wins")
    winner = F.when(result == 1, F.col("home_team_id")).when(
        result == 0, F.col("visitor_team_id")
    )
    return F.coalesce(F.col("team_id") == winner, F.lit(False))


def build_game_facts(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Build one typed fact per deduplicated box-score row with a complete key and a game date."""
    details = deduplicate_game_details(
        game_details.filter(all_not_null(*LINE_KEY)), LINE_KEY, *game_details.columns
    )
    dated_games = deduplicate_games(games).filter(F.isnotnull("game_date_est"))
    comment = F.coalesce("comment_text", F.lit(""))
    dimension_columns = (*LINE_KEY, "season", "player_name", "start_position")
    return attach(details, dated_games, ["game_id"]).select(
        *(F.col(name).alias(f"dim_{name}") for name in dimension_columns),
        F.col("game_date_est").alias("dim_game_date"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *(
            comment.contains(code).alias(f"dim_{name}")
            for name, code in ABSENCE_CODES.items()
        ),
        clock_minutes(F.col("min_played")).alias("m_minutes"),
        *(nearest_int(F.col(name)).alias(f"m_{name}") for name in COUNTED_MEASURES),
    )


def get_rejected_game_details(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Return rows with a null key column or no game date, each with its rejection ``reason``."""
    reason = first_violated_rule(
        [NotNull(name) for name in (*LINE_KEY, "game_date_est")]
    )
    dated_details = attach(game_details, get_game_dates(games), ["game_id"], "left")
    return dated_details.withColumn("reason", reason).filter(F.isnotnull("reason"))


def get_game_dates(games: DataFrame) -> DataFrame:
    """Return the earliest date per game, excluding games without a date."""
    dated_games = games.filter(F.isnotnull("game_date_est"))
    return dated_games.groupBy("game_id").agg(
        F.min("game_date_est").alias("game_date_est")
    )


def aggregate_game_totals(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate points, games and wins at each level in ``LEVELS``.

    Each level is aggregated per game first, so a win counts once rather than once per player.
    """
    player_points = (
        game_details.filter(all_not_null(*LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(F.max("pts").alias("pts"))
    )
    per_game = aggregate_grouping_sets(
        attach(player_points, deduplicate_games(games), ["game_id"]).withColumn(
            "won", team_won()
        ),
        {name: (*columns, "game_id") for name, columns in LEVELS.items()},
        F.sum("pts").alias("points"),
        F.bool_or("won").alias("any_won"),
    )
    return per_game.groupBy(LEVEL_COLUMN, "player_id", "team_id", "season").agg(
        F.sum("points").alias("total_points"),
        F.count("*").alias("num_games"),
        F.count_if("any_won").alias("num_wins"),
    )


def compute_absence_rates(facts: DataFrame) -> DataFrame:
    """Compute games, points and not-with-team (NWT) absence rates by player name and home/away."""
    absence_count = F.count_if("dim_not_with_team")
    return facts.groupBy("dim_player_name", "dim_is_playing_at_home").agg(
        F.count("*").alias("num_games"),
        F.sum("m_pts").alias("total_points"),
        absence_count.alias("bailed_num"),
        (absence_count / F.count("*")).alias("bail_pct"),
    )


def load_game_facts(
    warehouse: Warehouse, game_details: DataFrame, games: DataFrame
) -> DataFrame:
    """Overwrite the fact table, quarantine invalid rows and report same-day player duplicates."""
    facts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(GAME_FACTS, build_game_facts(game_details, games)),
        lambda: warehouse.overwrite(
            REJECTED_LINES, get_rejected_game_details(game_details, games)
        ),
    )
    duplicates = find_duplicate_keys(
        facts, ["dim_game_date", "dim_team_id", "dim_player_id"]
    )
    if key_count := warehouse.overwrite(SAME_DAY_LINES, duplicates).count():
        log.warning(
            "%d (date, team, player) keys repeat; see %s",
            key_count,
            SAME_DAY_LINES.name,
        )
    return facts


def _read_box_scores(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_raw_tables(spark, data_dir, "game_details", "games")


def game_details_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (game, team, player) keys in the raw box scores."""
    return find_duplicate_keys(read_raw(spark, data_dir, "game_details"), LINE_KEY)


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw box scores by game, team and player, keeping all columns."""
    details = read_raw(spark, data_dir, "game_details")
    return deduplicate_game_details(details, LINE_KEY, *details.columns)


def fct_game_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the game fact table: box scores with game context, absence flags, minutes and counts."""
    return load_game_facts(Warehouse.scratch(spark), *_read_box_scores(spark, data_dir))


def player_bail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's not-with-team (NWT) absence rate, highest first."""
    rates = compute_absence_rates(build_game_facts(*_read_box_scores(spark, data_dir)))
    # Most rates are 0. Break ties by key to avoid skew, or one task would sort all of those rows.
    return rates.orderBy(
        F.desc("bail_pct"), "dim_player_name", "dim_is_playing_at_home"
    )


def game_grouping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, games and wins by player and team, by player and season, and by team."""
    return aggregate_game_totals(*_read_box_scores(spark, data_dir))


def game_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top single-team scorer, the top single-season scorer and the team with most wins."""
    id_columns = ("player_id", "team_id", "season")
    level = F.col(LEVEL_COLUMN)
    score = F.when(level == "team", F.col("num_wins")).otherwise(
        F.zeroifnull("total_points")
    )
    candidates = (
        game_grouping_totals(spark, data_dir)
        .filter((level != "player_season") | F.isnotnull("season"))
        .select(LEVEL_COLUMN, *id_columns, score.alias("score"))
    )
    return first_per_key(
        candidates,
        [LEVEL_COLUMN],
        order_desc_nulls_last("score") + order_asc_nulls_last(*id_columns),
    )


def team_best_stretch(
    spark: SparkSession, data_dir: str, length: int = 90
) -> DataFrame:
    """Return each team's maximum win count over a rolling window of ``length`` games."""
    details, games = _read_box_scores(spark, data_dir)
    team_games = (
        details.filter(F.isnotnull("team_id")).select("team_id", "game_id").distinct()
    )
    dated_games = attach(
        team_games,
        deduplicate_games(games).filter(F.isnotnull("game_date_est")),
        ["game_id"],
    )
    max_wins = compute_max_rolling_count(
        dated_games, "team_id", GAME_ORDER, team_won(), length
    )
    return max_wins.toDF("team_id", "num_games", "most_wins")


def player_scoring_streak(
    spark: SparkSession, data_dir: str, above: int = 10
) -> DataFrame:
    """Return each player's longest streak of games with more than ``above`` points."""
    details, games = _read_box_scores(spark, data_dir)
    points = (
        details.filter(F.isnotnull("player_id"))
        .groupBy("player_id", "game_id")
        .agg(F.max("pts").alias("pts"))
    )
    dated_points = attach(points, get_game_dates(games), ["game_id"])
    streaks = compute_longest_streak(
        dated_points, "player_id", GAME_ORDER, F.col("pts") > above
    )
    return streaks.toDF("player_id", "num_games", "longest_streak")


def points_by_scoring_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box scores by season and the player's scoring class as of that season."""
    details, games = _read_box_scores(spark, data_dir)
    statuses = players.build_player_statuses(
        read_raw(spark, data_dir, "player_seasons"), players.LATEST_SEASON
    )
    seasons = games.groupBy("game_id").agg(F.min("season").alias("season"))
    appearances = attach(
        get_player_appearances(details, "player_name"), seasons, ["game_id"]
    )
    classified = players.CLASS_RUNS.as_of(
        appearances, players.CLASS_RUNS.backfill(statuses), "season"
    )
    return classified.groupBy("season", "scoring_class").agg(
        F.count("*").alias("num_lines"),
        F.count_distinct("player_id").alias("num_players"),
        F.avg("pts").alias("avg_points"),
    )
