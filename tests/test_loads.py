"""Tests for file ingestion and fact loads: accepted rows, quarantined rows and storage layout."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import upsert
from tallyhouse.operators.quality import (
    AcceptedValues,
    DataQualityError,
    Unique,
    audit,
    validate_schema,
)
from tallyhouse.plans import (
    data_quality,
    device_usage,
    event_log,
    games,
    graph,
    matches,
)
from tallyhouse.plans.device_usage_sql import DEVICE_USER_ROLLUP, USER_DEVICE_ROLLUP
from tallyhouse.session import setting
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.raw import SCHEMAS, read_raw_tables
from tests.odd_rows import IDS, TEXTS
from tests.support import assert_matches_sql, assert_rows, data_files, sort_rows

HEADER = "url,referrer,user_id,device_id,host,event_time"


def test_csv_ingestion_is_lossless_and_idempotent(warehouse, frame, tmp_path):
    texts = [
        *TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "\n",
        "\r",
        "\t x ",
        "\0",
        "\ufeff",
        "x" * 5000,
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123_456)
    rows = [
        (text or "/", text, IDS[i % len(IDS)], 1, "", timestamp)
        for i, text in enumerate(texts)
    ] * 2
    write_csv(frame(SCHEMAS["web_events"], rows), str(tmp_path / "csv"))
    for _ in range(2):
        event_log.ingest_event_files(warehouse, str(tmp_path / "csv"), "first")
    assert_rows(warehouse.read(event_log.LOADED_EVENTS).drop("delivery"), rows)


def test_large_multiline_csv_export_is_read_in_parallel(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(
        spark.range(0, 250_000, 1, 1).withColumn("text", F.lit("two\nlines")), path
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        intact_df = read_csv(spark, path).filter(F.col("text") == "two\nlines")
        partition_counts = (
            intact_df.groupBy(F.spark_partition_id()).count().select("count")
        )
        assert_rows(partition_counts, [(50_000,), (100_000,), (100_000,)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_invalid_records_are_quarantined_with_reason(warehouse, tmp_path, line_end):
    # The invalid records are synthetic.
    reason_by_record = {
        "/,,1,2,h,2023-01-01 10:00:00": None,
        "/,,one,2,h,2023-01-01 10:00:00": "type(user_id)",
        "/,,1,2,h,2023-02-30 10:00:00": "type(event_time)",
        "/,,1,2,,2023-01-01 10:00:00": "not_null(host)",
        "/,,1": "field_count",
        "/,,1,2,h,2023-01-01 10:00:00,extra": "field_count",
    }
    path = tmp_path / "events.csv"
    path.write_bytes(line_end.join([HEADER, *reason_by_record, ""]).encode())
    loaded_df = event_log.ingest_event_files(warehouse, str(path), "d1", line_end)
    assert_rows(loaded_df, [("/", None, 1, 2, "h", datetime(2023, 1, 1, 10), "d1")])
    rejected = warehouse.read(event_log.REJECTED_EVENTS).collect()
    assert sorted(row.reason for row in rejected) == sorted(
        filter(None, reason_by_record.values())
    )
    assert any('"user_id":"one"' in row.record for row in rejected)


def test_csv_with_mismatched_header_is_rejected(warehouse, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(
        "host,referrer,user_id,device_id,url,event_time\nh,,1,2,/,2023-01-01\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        event_log.ingest_event_files(warehouse, str(path), "d1")


def test_csv_columns_are_strings_unless_types_are_inferred(spark, tmp_path):
    path = tmp_path / "scores.csv"
    path.write_text('name,score\n"",7\n,\n')
    assert_rows(read_csv(spark, str(path)), [("", "7"), (None, None)])
    assert_rows(read_csv(spark, str(path), infer_types=True), [("", 7), (None, None)])


def test_event_files_are_partitioned_by_year_and_sorted(spark, warehouse, data_dir):
    inputs = read_raw_tables(spark, data_dir, "web_events", "devices")
    first_count, second_count = (
        event_log.load_events(warehouse, *inputs).count() for _ in range(2)
    )
    assert first_count == second_count
    for file in data_files(warehouse.folder(event_log.EVENTS)):
        rows = pq.ParquetFile(file).read(["event_date", "host"]).to_pylist()
        keys = [(row["event_date"], row["host"]) for row in rows]
        assert keys == sort_rows(keys)
        assert {f"event_year={day.year}" for day, _ in keys if day} <= {
            file.parent.name
        }


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_match_csv_files_load_into_bucketed_tables(
    warehouse, frame, tmp_path, line_end
):
    end_of_day = datetime(2016, 1, 1, 23, 59, 59, 999_999, UTC)
    rows_by_table = {
        "matches": [
            ("m1", True, "p", end_of_day, "x", ""),
            ("m2", None, None, None, None, None),
        ],
        "match_details": [
            ("m1", "Zoë ", 3, None),
            ("m2", "b", 1, 1),
            ("gone", "b", 1, 1),
        ],
        "match_medals": [("m1", "Zoë ", 2**40, "Killing Spree", 2)],
    }
    for name, rows in rows_by_table.items():
        write_csv(frame(SCHEMAS[name], rows), str(tmp_path / name))
        (tmp_path / f"{name}.csv").mkdir()
        for file in (tmp_path / name).glob("part-*"):
            content = file.read_bytes().replace(b"\n", line_end)
            (tmp_path / f"{name}.csv" / file.name).write_bytes(content)
    tables = matches.MatchTables.declare(buckets=4)
    for _ in range(2):
        summary_df = matches.load_match_files(warehouse, str(tmp_path), tables)
    assert_rows(
        summary_df,
        [
            (
                table.name,
                len(rows),
                len(rows),
                4,
                len(data_files(warehouse.folder(table))),
            )
            for table, rows in zip(tables, rows_by_table.values(), strict=True)
        ],
    )
    details_df = matches.read_match_details_for_day(warehouse, date(2016, 1, 1), tables)
    assert_rows(details_df, [("m1", "Zoë ", 3, None, True, "p", end_of_day)])


def test_every_game_detail_is_loaded_as_fact_or_quarantined(
    spark, warehouse, data_dir, caplog
):
    details_df, games_df = read_raw_tables(spark, data_dir, "game_details", "games")
    facts_df = games.load_game_facts(warehouse, details_df, games_df)
    keys_df = facts_df.select(*(f"dim_{name}" for name in games.LINE_KEY)).toDF(
        *games.LINE_KEY
    )
    rejected = warehouse.read(games.REJECTED_LINES).collect()
    assert details_df.join(keys_df, list(games.LINE_KEY), "left_anti").count() == len(
        rejected
    )
    assert {row.reason for row in rejected} == {
        f"not_null({name})" for name in (*games.LINE_KEY, "game_date_est")
    }
    assert (
        f"{warehouse.read(games.SAME_DAY_LINES).count()} (date, team, player)"
        in caplog.text
    )


def test_team_vertex_uses_properties_of_first_loaded_row(warehouse, frame):
    teams = [
        (2, 1, "AAA", "Ants", "Town", "Hall", 1900),
        (1, 1, "AAA", "Bees", "Town", None, 1900),
    ]
    properties = list(
        zip(graph.TEAM_FIELDS, ["AAA", "Bees", "Town", None, "1900"], strict=True)
    )
    vertices = graph.load_team_vertices(warehouse, frame(SCHEMAS["teams"], teams))
    assert_rows(vertices, [(1, "team", properties)])


def test_both_rollups_are_loaded_from_one_staged_run(spark, warehouse, data_dir):
    events, devices = read_raw_tables(spark, data_dir, "web_events", "devices")
    device_usage.stage_usage(warehouse, events, date(2023, 1, 1))
    device_usage.stage_usage(warehouse, events.limit(0), date(2023, 1, 2))
    device_usage.load_usage_rollups(warehouse, devices, date(2023, 1, 1))
    assert_matches_sql(
        warehouse.read(device_usage.USER_ROLLUP), USER_DEVICE_ROLLUP, data_dir
    )
    pages = warehouse.read(device_usage.DEVICE_PAGES)
    assert_matches_sql(
        device_usage.concat_user_pages(pages), DEVICE_USER_ROLLUP, data_dir
    )


def test_upsert_inserts_new_updates_matched_and_preserves_unmatched_rows(frame):
    schema = "id int, total int, label string"
    target_df = frame(schema, [(1, 1, "kept"), (2, 2, "old"), (3, None, None)])
    updates_df = frame(schema, [(2, None, "new"), (3, 3, "new"), (4, 4, "new")])
    merged_df = upsert(target_df, updates_df, ["id"], {"total": lambda old, new: new})
    assert_rows(
        merged_df, [(1, 1, "kept"), (2, None, "old"), (3, 3, None), (4, 4, "new")]
    )


def test_audit_counts_invalid_values_and_duplicate_keys(frame):
    df = frame(
        "id int, kind string",
        [(1, "a"), (1, "a"), (1, "z"), (None, None), (None, None)],
    )
    report = audit(
        df, "t", [AcceptedValues("kind", ("a", "b")), Unique(("id", "kind"))]
    )
    assert_rows(
        report,
        [
            ("t", "kind", "allowed_values", 5, 1, False),
            ("t", "id, kind", "unique", 5, 1, False),
        ],
    )


def test_strict_checks_raise_descriptive_errors(spark, frame, data_dir):
    with pytest.raises(DataQualityError, match=r"web_events breaks not_null\(host\)"):
        data_quality.events_contract_check(spark, data_dir, strict=True)
    with pytest.raises(
        DataQualityError, match="id is string, not bigint; host is missing"
    ):
        validate_schema(
            frame("id string", []), "t", StructType.fromDDL("id bigint, host string")
        )
