"""Tests for report tie-breaking and boundary cases, using synthetic rows and hand-computed results."""

import hashlib
import json
import math
from datetime import UTC, date, datetime, timedelta
from itertools import count, islice

import pytest
from pyspark.sql.types import StructType

from tallyhouse.plans import data_quality, experiments, games, matches, messages
from tallyhouse.sources.raw import SCHEMAS, raw_path, read_raw_tables
from tests.support import assert_rows, get_executed_plan

NOON = datetime(2023, 3, 30, 12, tzinfo=UTC)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def table(frame, folder):
    """Return a function that writes a raw table, filling unspecified columns with nulls."""

    def write_raw_table(name: str, columns: str, rows: list[tuple]) -> None:
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        field_names = StructType.fromDDL(SCHEMAS[name]).names
        df = frame(
            SCHEMAS[name], [tuple(map(record.get, field_names)) for record in records]
        )
        df.write.parquet(raw_path(folder, name))

    return write_raw_table


def test_game_leaders_break_ties_by_lowest_id_and_count_wins_once(spark, table, folder):
    game_rows = [(1, 2020, 7, 8, 0), (2, 2021, 7, 8, 1), (3, None, 7, 9, None)]
    table(
        "games", "game_id season home_team_id visitor_team_id home_team_wins", game_rows
    )
    detail_rows = [(1, 8, 2, 30), (1, 8, 2, 5), (1, 8, 5, None), (2, 7, 2, 30)]
    detail_rows += [(3, 9, 4, 31), (3, 7, 3, 31), (99, 7, 1, 90)]
    table("game_details", "game_id team_id player_id pts", detail_rows)
    expected = [
        ("player_team", 3, 7, None, 31.0),
        ("player_season", 2, None, 2020, 30.0),
        ("team", None, 7, None, 1.0),
    ]
    assert_rows(games.game_leaders(spark, folder), expected)


def test_game_details_use_scoring_class_as_of_game_season(spark, table, folder):
    season_rows = [("A", 2001, 20), ("A", 2003, 20.5), ("A", 2003, 1), ("B", 2001, 10)]
    table("player_seasons", "player_name season pts", season_rows)
    table(
        "games",
        "game_id season",
        [(0, 2000), (2, 2002), (2, 2003), (3, 2003), (4, 2023)],
    )
    detail_rows = [(game_id, 1, "A", game_id * 10) for game_id in (0, 2, 3, 4)]
    detail_rows += [(2, 1, "A", 1), (2, 2, "B", None)]
    table("game_details", "game_id player_id player_name pts", detail_rows)
    expected = [
        (2000, None, 1, 1, 0.0),
        (2002, "good", 1, 1, 20.0),
        (2002, "bad", 1, 1, None),
        (2003, "star", 1, 1, 30.0),
        (2023, None, 1, 1, 40.0),
    ]
    assert_rows(games.points_by_scoring_class(spark, folder), expected)


def test_kpi_weeks_start_on_monday_and_empty_weeks_report_churn(spark, table, folder):
    sunday_night = datetime(2024, 1, 7, 23, 59, 59)
    monday = datetime(2024, 1, 15)
    rows = [
        *[(sunday_night, 1, "purchase", 5.0)] * 2,
        (sunday_night, 2, "Purchase", 7.0),
        (monday, 1, "purchase", math.inf),
        (monday, 3, "purchase", 2.0),
        (monday, None, "purchase", 9.0),
    ]
    table("events", "ts user_id event_type value", rows)
    expected = [
        (date(2024, 1, 1), 10.0, 3, 2, 1.5, 2, 0, 0, 2),
        (date(2024, 1, 8), 0.0, 0, 0, None, 0, 0, 2, -2),
        (date(2024, 1, 15), 2.0, 2, 2, 1.0, 1, 1, 0, 2),
    ]
    assert_rows(experiments.kpi_summary(spark, folder), expected)


@pytest.fixture
def played(spark, table, folder):
    match_rows = [
        ("1", "a", "x", "Old"),
        ("2", "B", "x", "Pit"),
        ("3", None, "y", None),
    ]
    table(
        "matches",
        "match_id playlist_id mapid map_name",
        [*match_rows, ("4", None, None, "No id")],
    )
    detail_rows = [
        ("1", "ann", 4),
        ("2", "ann", 6),
        ("3", "Zed", 5),
        ("1", "Zed", None),
        ("9", "cy", 50),
    ]
    table("match_details", "match_id player_gamertag player_total_kills", detail_rows)
    medal_rows = [
        ("1", "ann", 1, "Killing Spree", 1),
        ("2", "ann", 1, None, None),
        ("3", "nobody", 1, "Killing Spree", 2),
        ("1", "ann", 2, "killing spree", 9),
    ]
    table(
        "match_medals",
        "match_id player_gamertag medal_id medal_name medal_count",
        medal_rows,
    )
    return read_raw_tables(spark, folder, *matches.RAW_TABLES)


def test_match_leaders_break_ties_by_code_point_and_exclude_nulls(played):
    expected = [
        ("avg_kills", 1, "Zed", None, 5.0),
        ("top_playlist", 1, "B", None, 1.0),
        ("top_map", 1, "x", "Pit", 2.0),
        ("killing_spree_map", 1, "y", None, 2.0),
    ]
    assert_rows(matches.build_leaderboards(*played), expected)


def test_medal_and_map_names_come_from_derived_or_supplied_dimensions(
    warehouse, frame, played, folder
):
    tables = matches.MatchTables.declare(buckets=2, by_day=False)
    matches.load_bucketed(warehouse, tables, *played)
    frame(matches.MEDALS.columns, [(1, "Delivered")]).write.parquet(f"{folder}/medals")
    matches.load_match_dimensions(
        warehouse, medals_path=f"{folder}/medals", tables=tables
    )
    expected = [
        ("x", "Pit", 1, "Delivered", 1, 2, 1, 5.0),
        ("x", "Pit", 2, None, 9, 1, 1, 4.0),
        ("y", None, 1, "Delivered", 2, 1, 1, None),
    ]
    assert_rows(matches.load_medals_by_map(warehouse, tables), expected)


def test_lateness_starts_exactly_fifteen_seconds_after_window_end(spark, table, folder):
    event_times = [
        "12:05:14.999",
        "12:04:59.999",
        "12:05:15.000",
        "12:00:00.000",
        "12:05:00.000",
    ]
    received_at = NOON + timedelta(minutes=5, microseconds=-1)
    payloads = (
        json.dumps({"event_time": f"2023-03-30T{time}Z"}) for time in event_times
    )
    rows = [
        (message_id, received_at, payload)
        for message_id, payload in enumerate(payloads)
    ]
    table("traffic_messages", "message_id received_at payload", rows[::-1])
    expected = [(NOON, 2, 1, 299_999), (NOON + timedelta(minutes=5), 3, 0, -1)]
    assert_rows(messages.late_message_audit(spark, folder), expected)


def test_experiment_lift_reports_pooled_z_and_welch_t_statistics(spark, table, folder):
    def find_variant_user_ids(is_treatment: bool) -> list[int]:
        digests = (
            (n, hashlib.md5(b"button_color_v3:%d" % n).hexdigest()) for n in count()
        )
        user_ids = (
            n
            for n, digest in digests
            if (int(digest[:8], 16) % 10000 >= 5000) == is_treatment
        )
        return list(islice(user_ids, 4))

    # Per user: (seconds from exposure to sign-up, active days after exposure).
    # A sign-up at 0 seconds does not count as post-exposure.
    user_activity = [(1, 0), (0, 0), (-1, 1), (0, 1), (1, 1), (1, 1), (1, 3), (0, 3)]
    exposed_at, rows = datetime(2023, 1, 1, 12), []
    for user_id, (seconds, days) in zip(
        find_variant_user_ids(False) + find_variant_user_ids(True),
        user_activity,
        strict=True,
    ):
        rows += [
            (user_id, "/tasks", exposed_at),
            (user_id, "/signup", exposed_at + timedelta(0, seconds)),
        ]
        rows += [
            (user_id, "/tasks", exposed_at + timedelta(day + 1)) for day in range(days)
        ]
    table("web_events", "user_id url event_time", rows)
    expected = [
        ("signup", 4, 4, 0.25, 0.75, 2.0, 0.5 / math.sqrt(0.5 * 0.5 * (1 / 4 + 1 / 4))),
        ("active_days", 4, 4, 0.5, 2.0, 3.0, 1.5 / math.sqrt(1 / 3 / 4 + 4 / 3 / 4)),
    ]
    assert_rows(experiments.experiment_lift(spark, folder), expected)


def test_event_log_health_reports_null_timestamps_and_missing_last_day(
    spark, table, folder
):
    valid_rows = [("/", "h", 1, datetime(2023, 1, day)) for day in (1, 1, 2)]
    table(
        "web_events",
        "url host user_id event_time",
        [*valid_rows, *[("/", "h", None, None)] * 50],
    )
    expected = [
        (None, 50, 1.0, 1.0, None, None),
        (date(2023, 1, 1), 2, 0.0, 0.0, None, None),
        (date(2023, 1, 2), 1, 0.0, 0.0, 2.0, False),
        (date(2023, 1, 3), 0, None, None, 1.5, True),
    ]
    assert_rows(
        data_quality.event_log_health(spark, folder, through=date(2023, 1, 3)), expected
    )


def test_classifies_ip_addresses_by_lookup_outcome(spark, table, folder):
    expected_outcomes = {
        "0.0.0.9": "located",
        "000.0.00.09": "located",
        "0.0.0.10": "unlisted_ipv4",
        "010.1.1.1": "unlisted_ipv4",
        "2001:db8::1": "unlisted_ipv6",
        "::ffff:0.0.0.10": "unlisted_ipv6",
        "::ffff:0:9": "locatable_as_ipv4",
        " 0.0.0.9\n": "padded",
        "\t::1": "padded",
        "0.0.0.256": "malformed",
        " 1.2.3": "malformed",
        "0.0.0.9:80": "malformed",
        "": "malformed",
    }
    table("ip_ranges", "ip_from ip_to", [(0, 9)])
    table(
        "traffic_messages",
        "payload",
        [(json.dumps({"ip": ip}),) for ip in expected_outcomes],
    )
    classified_df = messages.with_lookup_outcome(
        messages.ip_geolocation(spark, folder).checkpoint()
    )
    assert_rows(classified_df.select("ip", "outcome"), expected_outcomes.items())
    _, udf_input_plan = get_executed_plan(classified_df).split("ArrowEvalPython")
    assert "Contains(ip" in udf_input_plan
