"""DuckDB reference queries that compute the expected match reports from the raw tables."""

_COMPLETION_DAY = "make_timestamp(epoch_us(completion_date))::DATE"

MATCHES_BUCKETED_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}_bucketed' AS table_name, count(*) AS row_count,
        count(DISTINCT match_id) AS num_matches, 16 AS num_buckets FROM {table}"""
    for table in ("matches", "match_details", "match_medals")
)

MATCHES_DAY_DETAILS = f"""
SELECT match_details.*, is_team_game, playlist_id, completion_date
FROM match_details JOIN matches USING (match_id) WHERE {_COMPLETION_DAY} = '2016-01-01'
"""

MATCH_STAR_AGGREGATE = """
SELECT player_gamertag, playlist_id, mapid, count(*) AS num_matches,
    sum(player_total_kills)::BIGINT AS total_kills,
    sum(player_total_deaths)::BIGINT AS total_deaths,
    avg(player_total_kills) AS avg_kills, ifnull(sum(medals), 0)::BIGINT AS total_medals
FROM match_details JOIN matches USING (match_id) LEFT JOIN (
    SELECT match_id, player_gamertag, sum(medal_count) AS medals FROM match_medals GROUP BY ALL
) USING (match_id, player_gamertag)
GROUP BY ALL
"""

MATCH_LEADERBOARDS = """
SELECT DISTINCT ON (question) question, winner,
    (SELECT max(map_name) FROM matches WHERE mapid = winner AND question LIKE '%map') AS map_name,
    score
FROM (
    SELECT 'avg_kills' AS question, player_gamertag AS winner, avg(player_total_kills) AS score
    FROM match_details JOIN matches USING (match_id) GROUP BY ALL
    UNION ALL SELECT 'top_playlist', playlist_id, count(*) FROM matches GROUP BY ALL
    UNION ALL SELECT 'top_map', mapid, count(*) FROM matches GROUP BY ALL
    UNION ALL SELECT 'killing_spree_map', mapid, sum(medal_count)
    FROM match_medals JOIN matches USING (match_id) WHERE medal_name = 'Killing Spree' GROUP BY ALL
) WHERE winner IS NOT NULL AND score IS NOT NULL
ORDER BY score DESC, winner
"""

MATCH_DASHBOARD_EXTRACT = f"""
SELECT {_COMPLETION_DAY} AS completion_day, playlist_id, mapid, is_team_game,
    count(*) AS num_matches, len(list_distinct(flatten(list(players)))) AS num_players,
    ifnull(sum(kills), 0)::BIGINT AS total_kills, ifnull(sum(deaths), 0)::BIGINT AS total_deaths,
    ifnull(sum(medals), 0)::BIGINT AS total_medals
FROM matches LEFT JOIN (
    SELECT match_id, list(player_gamertag) AS players, sum(player_total_kills) AS kills,
        sum(player_total_deaths) AS deaths
    FROM match_details GROUP BY match_id
) USING (match_id) LEFT JOIN (
    SELECT match_id, sum(medal_count) AS medals FROM match_medals GROUP BY match_id
) USING (match_id)
GROUP BY ALL
"""

MATCH_MEDALS_BY_MAP = """
SELECT mapid, (SELECT max(map_name) FROM matches m WHERE m.mapid = totals.mapid) AS map_name,
    medal_id,
    (SELECT max(medal_name) FROM match_medals m WHERE m.medal_id = totals.medal_id) AS medal_name,
    totals.* EXCLUDE (mapid, medal_id)
FROM (
    SELECT mapid, medal_id, coalesce(sum(medal_count), 0)::BIGINT AS total_medals,
        count(DISTINCT match_id) AS num_matches, count(DISTINCT player_gamertag) AS num_players,
        avg(player_total_kills) AS avg_kills
    FROM match_medals JOIN matches USING (match_id)
        LEFT JOIN match_details USING (match_id, player_gamertag)
    GROUP BY ALL
) totals
"""
