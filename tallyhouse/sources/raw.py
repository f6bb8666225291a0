"""Raw table schemas and readers. Each table is a ``NAME.parquet`` file or folder in a data dir."""

from pyspark.sql import DataFrame, SparkSession

# Column order matters: it determines which row is kept when deduplicating by key.
SCHEMAS = {
    "web_events": """
        url string, referrer string, user_id bigint, device_id bigint, host string,
        event_time timestamp_ntz""",
    "devices": """
        device_id bigint,
        browser_type string, browser_version_major bigint, browser_version_minor bigint,
        browser_version_patch bigint,
        device_type string, device_version_major bigint, device_version_minor bigint,
        device_version_patch bigint,
        os_type string, os_version_major bigint, os_version_minor bigint,
        os_version_patch bigint""",
    "traffic_messages": "message_id bigint, received_at timestamp, payload string",
    "ip_ranges": """
        ip_from bigint, ip_to bigint, country_code string, region_name string, city_name string""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
    "player_seasons": """
        player_name string, age int, height string, weight int, college string, country string,
        draft_year string, draft_round string, draft_number string,
        gp float, pts float, reb float, ast float, netrtg float,
        oreb_pct float, dreb_pct float, usg_pct float, ts_pct float, ast_pct float, season int""",
    "games": """
        game_date_est date, game_id bigint, game_status_text string,
        home_team_id bigint, visitor_team_id bigint, season int,
        team_id_home bigint, pts_home float, fg_pct_home float, ft_pct_home float,
        fg3_pct_home float, ast_home float, reb_home float,
        team_id_away bigint, pts_away float, fg_pct_away float, ft_pct_away float,
        fg3_pct_away float, ast_away float, reb_away float, home_team_wins int""",
    "game_details": """
        game_id bigint, team_id bigint, team_abbreviation string, team_city string,
        player_id bigint, player_name string, nickname string, start_position string,
        comment_text string, min_played string,
        fgm float, fga float, fg_pct float, fg3m float, fg3a float, fg3_pct float,
        ftm float, fta float, ft_pct float, oreb float, dreb float, reb float,
        ast float, stl float, blk float, turnovers float, pf float, pts float, plus_minus float""",
    "teams": """
        load_seq bigint, team_id bigint, abbreviation string, nickname string, city string,
        arena string, yearfounded int""",
    "actor_films": """
        actor string, actorid string, film string, film_year int, votes int, rating float,
        filmid string""",
    "matches": """
        match_id string, is_team_game boolean, playlist_id string, completion_date timestamp,
        mapid string, map_name string""",
    "match_details": """
        match_id string, player_gamertag string, player_total_kills int, player_total_deaths int""",
    "match_medals": """
        match_id string, player_gamertag string, medal_id bigint, medal_name string,
        medal_count int""",
}


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(raw_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables."""
    return [read_raw(spark, data_dir, name) for name in names]


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream a raw table in micro-batches of up to ``batch_bytes``, or of one oversized file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream requires a folder or a glob. The braces turn a single file name into a glob.
    return reader.parquet(raw_path(data_dir, f"{{{name}}}"))
