"""DuckDB reference queries for the box-score reports, run against the raw tables."""

from tallyhouse.plans.players_sql import SCORING_CLASS

DISTINCT_GAMES = (
    "SELECT DISTINCT ON (game_id) * FROM games ORDER BY COLUMNS(*) NULLS LAST"
)

APPEARANCES = """
SELECT DISTINCT ON (player_id, game_id) * FROM game_details
WHERE player_id IS NOT NULL AND game_id IS NOT NULL
ORDER BY pts DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
"""

GAME_DETAILS_DUPLICATES = """
SELECT game_id, team_id, player_id, count(*) AS row_count
FROM game_details GROUP BY ALL HAVING row_count > 1
"""

GAME_DETAILS_DEDUPE = """
SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details
ORDER BY pts DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
"""

_WON = """coalesce(team_id = home_team_id AND home_team_wins = 1
    OR team_id = visitor_team_id AND home_team_wins = 0, false)"""

_GAME_DETAILS_WITH_RESULT = f"""
SELECT *, {_WON} AS won FROM ({GAME_DETAILS_DEDUPE}) JOIN ({DISTINCT_GAMES}) USING (game_id)
WHERE team_id IS NOT NULL AND player_id IS NOT NULL
"""

_MEASURES = (
    "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus"
)
_NUMBER = "[0-9]+([.][0-9]+)?"


def round_half_even_sql(value: str) -> str:
    """Return a SQL expression that rounds ``value`` to an INT using half-even rounding."""
    return f"try_cast(round_even({value}::DOUBLE, 0) AS INT)"


FCT_GAME_DETAILS_LOAD = f"""
SELECT game_id AS dim_game_id, game_date_est AS dim_game_date, season AS dim_season,
    team_id AS dim_team_id, player_id AS dim_player_id, player_name AS dim_player_name,
    start_position AS dim_start_position, team_id = home_team_id AS dim_is_playing_at_home,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
    (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
    CASE WHEN min_played SIMILAR TO '{_NUMBER}' THEN min_played::DOUBLE
        WHEN min_played SIMILAR TO '{_NUMBER}:{_NUMBER}'
        THEN split(min_played, ':')[1]::DOUBLE + split(min_played, ':')[2]::DOUBLE / 60
    END AS m_minutes,
    {", ".join(f"{round_half_even_sql(name)} AS m_{name}" for name in _MEASURES.split())}
FROM ({_GAME_DETAILS_WITH_RESULT}) WHERE game_date_est IS NOT NULL
"""

PLAYER_BAIL_RATE = f"""
SELECT dim_player_name, dim_is_playing_at_home, count(*) AS num_games,
    sum(m_pts)::BIGINT AS total_points, count(*) FILTER (dim_not_with_team) AS bailed_num,
    bailed_num / num_games AS bail_pct
FROM ({FCT_GAME_DETAILS_LOAD}) GROUP BY 1, 2
"""

GAME_GROUPING_TOTALS = f"""
SELECT CASE WHEN grouping(player_id) = 1 THEN 'team'
        WHEN grouping(season) = 1 THEN 'player_team' ELSE 'player_season' END AS aggregation_level,
    player_id, team_id, season, sum(pts) AS total_points, count(DISTINCT game_id) AS num_games,
    count(DISTINCT game_id) FILTER (won) AS num_wins
FROM ({_GAME_DETAILS_WITH_RESULT}) GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
"""

GAME_LEADERS = f"""
SELECT DISTINCT ON (aggregation_level) aggregation_level, player_id, team_id, season,
    if(aggregation_level = 'team', num_wins, coalesce(total_points, 0))::DOUBLE AS score
FROM ({GAME_GROUPING_TOTALS})
WHERE aggregation_level <> 'player_season' OR season IS NOT NULL
ORDER BY score DESC, player_id, team_id, season
"""

TEAM_BEST_STRETCH = f"""
SELECT team_id, count(*) AS num_games, max(wins)::BIGINT AS most_wins
FROM (
    SELECT team_id, sum({_WON}::INT) OVER (
        PARTITION BY team_id ORDER BY game_date_est, game_id ROWS 89 PRECEDING) AS wins
    FROM (SELECT DISTINCT team_id, game_id FROM game_details WHERE team_id IS NOT NULL)
    JOIN ({DISTINCT_GAMES}) USING (game_id) WHERE game_date_est IS NOT NULL
) GROUP BY team_id
"""

PLAYER_SCORING_STREAK = """
WITH played AS (
    SELECT player_id, game_id, min(game_date_est) AS day, (max(pts) > 10) IS TRUE AS scored
    FROM game_details JOIN games USING (game_id)
    WHERE player_id IS NOT NULL AND game_date_est IS NOT NULL GROUP BY player_id, game_id
), islands AS (
    SELECT player_id, scored, row_number() OVER (PARTITION BY player_id ORDER BY day, game_id)
        - row_number() OVER (PARTITION BY player_id, scored ORDER BY day, game_id) AS island
    FROM played
)
SELECT player_id, sum(length)::BIGINT AS num_games, max(if(scored, length, 0)) AS longest_streak
FROM (SELECT player_id, scored, island, count(*) AS length FROM islands GROUP BY ALL)
GROUP BY player_id
"""

POINTS_BY_SCORING_CLASS = f"""
WITH classes AS (
    SELECT player_name, season, {SCORING_CLASS} AS class
    FROM (SELECT player_name, season, max(pts) AS pts FROM player_seasons GROUP BY ALL)
), lines AS (
    SELECT *, (
        SELECT arg_max(class, c.season) FROM classes c
        WHERE c.player_name = d.player_name
            AND c.season BETWEEN 1996 AND g.season AND g.season <= 2022
    ) AS scoring_class
    FROM ({APPEARANCES}) d
    JOIN (SELECT game_id, min(season) AS season FROM games GROUP BY game_id) g USING (game_id)
)
SELECT season, scoring_class, count(*) AS num_lines, count(DISTINCT player_id) AS num_players,
    avg(pts) AS avg_points
FROM lines GROUP BY ALL
"""
