"""DuckDB reference queries for the player reports, run against the raw tables."""

_PROFILE_COLUMNS = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

SCORING_CLASS = """CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good'
    WHEN pts > 10 THEN 'average' ELSE 'bad' END"""

_SNAPSHOTS = f"""
WITH counted AS (
    SELECT DISTINCT ON (player_name, season) *, {SCORING_CLASS} AS class
    FROM player_seasons WHERE season BETWEEN 1996 AND 2022
    ORDER BY pts DESC, age DESC, height DESC, weight DESC, college DESC, country DESC,
        draft_year DESC, draft_round DESC, draft_number DESC, gp DESC, reb DESC, ast DESC
), snapshots AS (
    SELECT player_name,
        {", ".join(f"arg_max({name}, season) AS {name}" for name in _PROFILE_COLUMNS)},
        list(struct_pack(season, gp, pts, reb, ast) ORDER BY season) AS seasons,
        arg_max(class, season) AS scoring_class,
        (as_of - max(season))::INT AS years_since_last_active,
        max(season) = as_of AS is_active,
        as_of::INT AS current_season
    FROM counted JOIN generate_series(1996, 2022) calendar(as_of) ON season <= as_of
    GROUP BY player_name, as_of
)"""


def _status_history_sql(as_of: int) -> str:
    return f"""{_SNAPSHOTS}
SELECT player_name, scoring_class, is_active, min(current_season) AS start_season,
    max(current_season) AS end_season, {as_of} AS current_season
FROM (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS island
    FROM snapshots WHERE current_season <= {as_of}
) GROUP BY player_name, scoring_class, is_active, island
"""


PLAYERS_CUMULATIVE_STEP = (
    f"{_SNAPSHOTS} SELECT * FROM snapshots WHERE current_season = 2022"
)

PLAYERS_CUMULATIVE_BACKFILL = f"""{_SNAPSHOTS}
SELECT profile.*, seasons, scoring_class, years_since_last_active, is_active, current_season
FROM snapshots JOIN (
    SELECT player_name, {", ".join(f"max({name}) AS {name}" for name in _PROFILE_COLUMNS)}
    FROM player_seasons GROUP BY player_name
) profile USING (player_name)
"""

PLAYERS_SCD_JOB = f"""{_SNAPSHOTS}
SELECT player_name, scoring_class,
    min(current_season) AS start_date, max(current_season) AS end_date
FROM (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class ORDER BY current_season) AS island
    FROM snapshots
) GROUP BY player_name, scoring_class, island
"""

PLAYERS_SCD_BACKFILL = _status_history_sql(2021)

PLAYERS_SCD_INCREMENTAL = _status_history_sql(2022)

PLAYER_HISTORY_UNNEST = (
    f"{_SNAPSHOTS} SELECT player_name, season, gp, pts, reb, ast FROM counted"
)

PLAYER_IMPROVEMENT_RATIO = f"""{_SNAPSHOTS}
SELECT player_name,
    points[-1] / if(points[1] = 0, 1, points[1]) AS ratio_most_recent_to_first
FROM (SELECT player_name, list(pts::DOUBLE ORDER BY season) AS points FROM counted GROUP BY 1)
"""

PLAYER_STATE_CHANGES = f"""{_SNAPSHOTS}
SELECT this.player_name, this.current_season,
    CASE WHEN before.player_name IS NULL THEN 'New'
        WHEN this.is_active AND before.is_active THEN 'Continued Playing'
        WHEN this.is_active THEN 'Returned from Retirement'
        WHEN before.is_active THEN 'Retired'
        ELSE 'Stayed Retired' END AS player_state
FROM snapshots this LEFT JOIN snapshots before
    ON before.player_name = this.player_name AND before.current_season = this.current_season - 1
"""

PLAYER_ATTRIBUTE_SCD = f"""{_SNAPSHOTS}
SELECT player_name, height, college, country,
    min(season) AS start_season, max(season) AS end_season
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY season) - row_number() OVER (
        PARTITION BY player_name, height, college, country ORDER BY season) AS island
    FROM counted
) GROUP BY player_name, height, college, country, island
"""
