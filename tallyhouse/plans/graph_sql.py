"""DuckDB reference queries for the graph reports, run against the raw tables."""

from tallyhouse.plans.games_sql import APPEARANCES, DISTINCT_GAMES, round_half_even_sql


def _with_properties_sql(query: str, fields: str) -> str:
    return f"SELECT *, to_json(struct_pack({fields}))::VARCHAR AS properties FROM ({query})"


def _edge_endpoints_sql(subject: str, target: str, target_type: str) -> str:
    return f"""{subject}::VARCHAR AS subject_identifier, 'player' AS subject_type,
        {target}::VARCHAR AS object_identifier, '{target_type}' AS object_type"""


TEAM_VERTEX_JOB = """
SELECT team_id AS identifier, 'team' AS type,
    map(['abbreviation', 'nickname', 'city', 'arena', 'year_founded'],
        [abbreviation, nickname, city, arena, yearfounded::VARCHAR]) AS properties
FROM teams WHERE load_seq IN (SELECT min(load_seq) FROM teams GROUP BY team_id)
"""

GAME_VERTICES = _with_properties_sql(
    f"""SELECT game_id::VARCHAR AS identifier, 'game' AS type,
        pts_home::DOUBLE AS pts_home, pts_away::DOUBLE AS pts_away,
        if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team
    FROM ({DISTINCT_GAMES})""",
    "pts_home, pts_away, winning_team",
)

PLAYER_VERTICES = _with_properties_sql(
    """SELECT player_id::VARCHAR AS identifier, 'player' AS type, max(player_name) AS player_name,
        count(*) AS number_of_games, sum(pts) AS total_points,
        list_sort(list_distinct(list(team_id))) AS teams
    FROM game_details WHERE player_id IS NOT NULL GROUP BY player_id""",
    "player_name, number_of_games, total_points, teams",
)

PLAYER_GAME_EDGES = _with_properties_sql(
    f"""SELECT {_edge_endpoints_sql("player_id", "game_id", "game")}, 'plays_in' AS edge_type,
        start_position, pts::DOUBLE AS pts, team_id, team_abbreviation
    FROM ({APPEARANCES})""",
    "start_position, pts, team_id, team_abbreviation",
)

PLAYER_TEAM_EDGES = _with_properties_sql(
    f"""SELECT {_edge_endpoints_sql("player_id", "team_id", "team")}, 'plays_on' AS edge_type,
        count(DISTINCT game_id) AS num_games
    FROM game_details WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL""",
    "num_games",
)

PLAYER_PLAYER_EDGES = _with_properties_sql(
    f"""WITH kept AS ({APPEARANCES})
    SELECT {_edge_endpoints_sql("high.player_id", "low.player_id", "player")},
        if(high.team_abbreviation = low.team_abbreviation, 'shares_team', 'plays_against')
            AS edge_type,
        count(*) AS num_games, sum(high.pts) AS subject_points, sum(low.pts) AS object_points
    FROM kept high JOIN kept low USING (game_id) WHERE high.player_id > low.player_id
    GROUP BY ALL""",
    "num_games, subject_points, object_points",
)

PROPERTY_GRAPH_LOAD = f"""
SELECT table_name, type, count(*) AS row_count FROM (
    SELECT 'vertices' AS table_name, type FROM ({GAME_VERTICES})
    UNION ALL SELECT 'vertices', type FROM ({PLAYER_VERTICES})
    UNION ALL SELECT 'vertices', type FROM ({TEAM_VERTEX_JOB}) WHERE identifier IS NOT NULL
    UNION ALL SELECT 'edges', edge_type FROM ({PLAYER_GAME_EDGES})
    UNION ALL SELECT 'edges', edge_type FROM ({PLAYER_PLAYER_EDGES})
) GROUP BY ALL
"""

PROPERTY_GRAPH_UPKEEP = f"""
WITH kept AS ({APPEARANCES}), links AS (
    SELECT game_id, player_id, game_id AS object, 'plays_in' AS edge_type, pts, NULL AS other_pts
    FROM kept
    UNION ALL
    SELECT game_id, high.player_id, low.player_id,
        if(high.team_abbreviation = low.team_abbreviation, 'shares_team', 'plays_against'),
        high.pts, low.pts
    FROM kept high JOIN kept low USING (game_id) WHERE high.player_id > low.player_id
)
SELECT player_id::VARCHAR AS subject_identifier, object::VARCHAR AS object_identifier, edge_type,
    count(*) AS num_games,
    count(*) FILTER (game_id NOT IN (SELECT game_id FROM games WHERE season = 2022))
        AS previous_games,
    sum(pts) AS subject_points, sum(other_pts) AS object_points
FROM links GROUP BY ALL
"""

GRAPH_PLAYER_MAX_POINTS = f"""
SELECT v.player_name, {round_half_even_sql("max(pts)")} AS max_pts
FROM game_details JOIN ({PLAYER_VERTICES}) v ON identifier = player_id::VARCHAR
WHERE game_id IS NOT NULL GROUP BY v.player_name
"""

GRAPH_NEIGHBOR_METRICS = f"""
SELECT subject_identifier, object_identifier, edge_type, player_name,
    number_of_games / if(total_points = 0, 1, total_points) AS games_per_point,
    subject_points, num_games
FROM ({PLAYER_PLAYER_EDGES}) JOIN ({PLAYER_VERTICES}) ON identifier = subject_identifier
"""

TEAMMATE_COMPONENTS = f"""
WITH RECURSIVE kept AS ({APPEARANCES}), teammates AS (
    SELECT DISTINCT one.player_id, other.player_id AS mate
    FROM kept one JOIN kept other USING (game_id, team_abbreviation)
), reach(player_id, origin) AS (
    SELECT player_id, player_id FROM kept
    WHERE player_id NOT IN (SELECT player_id FROM teammates WHERE mate < player_id)
    UNION
    SELECT mate, origin FROM reach JOIN teammates USING (player_id) WHERE mate > origin
)
SELECT player_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT player_id, min(origin) AS component_id FROM reach GROUP BY player_id)
"""

PLAYER_SEPARATION = f"""
WITH RECURSIVE kept AS ({APPEARANCES}), met AS (
    SELECT DISTINCT one.player_id, other.player_id AS other_id
    FROM kept one JOIN kept other USING (game_id)
), source AS (
    SELECT player_id FROM met GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1
), reach(player_id, hops) USING KEY (player_id) AS (
    SELECT player_id, 0 FROM source
    UNION ALL
    SELECT DISTINCT other_id, hops + 1 FROM reach JOIN met USING (player_id)
    WHERE other_id NOT IN (SELECT player_id FROM recurring.reach)
)
SELECT player_id, (SELECT player_id FROM source) AS source_player_id, hops
FROM (SELECT DISTINCT player_id FROM kept) LEFT JOIN reach USING (player_id)
"""
