"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import ExitStack
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import generate_member_pairs
from tallyhouse.operators.growth import with_growth_states
from tallyhouse.operators.joins import (
    attach,
    join_dimension,
    attach_to_stream,
    split_by_bloom_filter,
)
from tallyhouse.operators.scd import Type2History
from tallyhouse.plans import (
    activity,
    actors,
    event_log,
    games,
    graph,
    growth,
    match_layouts,
    matches,
    messages,
    monthly_metrics,
    players,
    traffic,
)
from tallyhouse.plans.growth_sql import GROWTH_ACCOUNTING_STEP
from tallyhouse.scratch import CHECKPOINT_SETTING, get_shared_folder
from tallyhouse.session import SHUFFLE_PARTITIONS_SETTING, setting
from tallyhouse.sources.raw import SCHEMAS, raw_path, read_raw, read_raw_tables
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    get_test_data_dir,
    collect_sorted_rows,
    shuffled_rows,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with ExitStack() as stack:
        for name, value in LARGE_SCALE_CONF.items():
            stack.enter_context(setting(spark, name, value))
        yield


def test_skewed_key_is_split_when_joined_to_own_aggregate(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(id || '')"
    )
    assert "skew=true" in get_executed_plan(
        attach(df, df.groupBy("key").count(), ["key"])
    )


def test_pair_generation_distributes_large_group_across_tasks(spark):
    members = spark.range(600).selectExpr(
        "cast(id >= 0 AS int) AS game", "id AS player"
    )
    pairs = generate_member_pairs(members, "game", "player", slice_size=50)
    task_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(task_sizes) == 600 * 599 / 2
    assert max(task_sizes) < sum(task_sizes) / 4


def test_pair_generation_avoids_skew_when_all_groups_share_a_member(spark):
    members = spark.range(8000).selectExpr(
        "id AS game", "explode(array(-1, id)) AS player"
    )
    pairs = generate_member_pairs(members, "game", "player", slice_size=10)
    task_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(task_sizes) == 8000
    assert max(task_sizes) < sum(task_sizes) / 4


def test_unique_pairs_fill_half_a_shuffle_partition_per_task(spark):
    members = spark.range(16_000).selectExpr("id div 2 AS game", "id AS player")
    task_counts = (
        generate_member_pairs(members, "game", "player").groupBy("task").count()
    )
    avg_partition_size = 8000 / int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    assert max(row["count"] for row in task_counts.collect()) < 0.6 * avg_partition_size


def test_repeated_pairs_are_aggregated_before_shuffle(spark):
    # 20 groups of 40 players, with each group playing 8 games together.
    game_details = spark.range(160 * 40).selectExpr(
        "id div 40 AS game_id",
        "'A' AS team_abbreviation",
        "id % 800 AS player_id",
        "1F AS pts",
    )
    edges = graph.build_player_player_edges(game_details)
    num_pairs = 20 * 40 * 39 // 2
    assert shuffled_rows(edges) < num_pairs + 4 * game_details.count()
    assert_rows(
        edges.groupBy("properties").count(),
        [('{"num_games":8,"subject_points":8.0,"object_points":8.0}', num_pairs)],
    )


def test_pair_edges_skip_aqe_coalescing_and_sort_once_for_key_and_partition(spark):
    edges = graph.build_player_player_edges(
        read_raw(spark, get_test_data_dir("sf0.001"), "game_details")
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"):
        plan = get_executed_plan(
            graph.EDGES.conform(edges).sortWithinPartitions("edge_type")
        )
    last_stage = plan.partition("ShuffleQueryStage")[0]
    assert re.findall(r"Sort |AQEShuffleRead", last_stage) == ["Sort "]


def test_events_are_loaded_without_shuffle(spark, data_dir):
    events, _ = event_log._read_events_and_devices(spark, data_dir)
    assert "Exchange" not in get_executed_plan(events)


def test_game_details_are_partially_deduplicated_before_shuffle(spark, data_dir):
    plan = get_executed_plan(games.game_details_dedupe(spark, data_dir))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_scan_is_pruned_to_key_and_tiebreaker_columns(spark, data_dir):
    df = games.get_player_appearances(
        read_raw(spark, data_dir, "game_details"), "team_abbreviation"
    )
    columns = "game_id:bigint,team_id:bigint,team_abbreviation:string,player_id:bigint,pts:float"
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(df)


def test_daily_step_prunes_event_log_to_one_partition(
    spark, warehouse, frame, tmp_path
):
    log = frame(
        SCHEMAS["web_events"],
        [("/", "", n, 1, "h", datetime(2023, 3, n)) for n in (1, 2)],
    )
    path = raw_path(str(tmp_path), "web_events")
    log.withColumn("event_date", F.to_date("event_time")).write.parquet(
        path, None, "event_date"
    )
    # Add a corrupt file so that any step that scans the other day's partition fails.
    Path(path, "event_date=2023-03-02", "broken.parquet").write_text("not parquet")
    events = read_raw(spark, str(tmp_path), "web_events")
    day = date(2023, 3, 1)
    assert_rows(
        activity.update_user_datelists(warehouse, events, day), [(1, [day], day)]
    )
    metrics = monthly_metrics.upsert_array_metrics(warehouse, events, day)
    assert_rows(metrics, [(1, day, "site_hits", [1])])
    frame("device_id bigint", [(1,)]).write.parquet(raw_path(str(tmp_path), "devices"))
    assert_rows(
        event_log.events_sql_report(spark, str(tmp_path), day=day)[["user_id"]], [(1,)]
    )


def test_history_is_shuffled_before_exploding_to_daily_rows(spark, data_dir):
    events = read_raw(spark, data_dir, "web_events")
    datelists = activity.USER_DATES.backfill(events, date(2023, 1, 10))
    plan = get_executed_plan(with_growth_states(datelists, "dates_active"))
    assert re.findall("Generate|Exchange", plan)[:3] == [
        "Generate",
        "Exchange",
        "Generate",
    ]
    assert plan.count("FileScan") == 1


def test_history_is_repartitioned_by_exploded_row_count(spark):
    start_date = date(2023, 1, 1)
    end_date = date(2023, 1, 16)
    columns = {"dates_active": F.lit([start_date]), "date": F.lit(end_date)}
    snapshot = spark.range(0, 200_000, 1, 1).toDF("user_id").withColumns(columns)
    task_counts = (
        activity.USER_DATES.history(snapshot).groupBy(F.spark_partition_id()).count()
    )
    task_sizes = [row["count"] for row in task_counts.collect()]
    assert sum(task_sizes) == 16 * 200_000
    assert max(task_sizes) < 1_500_000


def test_pair_edge_key_validation_adds_no_shuffle(spark):
    edges = graph.build_player_player_edges(
        read_raw(spark, get_test_data_dir("sf0.001"), "game_details")
    )
    plan = get_executed_plan(graph.EDGES.conform(edges))
    assert re.findall(r"Window |Exchange|HashAggregate", plan)[:2] == [
        "Window ",
        "HashAggregate",
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 200_000, 4).select(F.col("id").cast("int"))
    candidates, unmatched = split_by_bloom_filter(spark.range(200_000), keys, ["id"])
    assert unmatched.filter("id % 4 = 0").isEmpty()
    assert 50_000 <= candidates.count() == 200_000 - unmatched.count() < 50_050


def test_restatement_shuffles_only_users_with_late_data(spark):
    def build_datelists(users, day):
        return users.select(
            F.col("id").alias("user_id"), F.lit([day]).alias("dates_active")
        )

    day1, day2 = date(2023, 3, 1), date(2023, 3, 2)
    snapshot = build_datelists(spark.range(50_000), day1).withColumn(
        "date", F.lit(day2)
    )
    late_activity = build_datelists(spark.range(49_999, 50_001), day2)
    joined, unaffected = activity.USER_DATES.restate(snapshot, late_activity, [day2])
    assert_rows(
        joined.select("user_id", "restatement"),
        [(49_999, "changed"), (50_000, "added")],
    )
    plan = get_executed_plan(unaffected)
    assert "Exchange" not in plan[: plan.index("Range (0, 50000")]


def test_funnel_scans_event_log_once(spark, data_dir):
    assert (
        get_executed_plan(traffic.funnel_conversion(spark, data_dir)).count("FileScan")
        == 1
    )


def test_actor_scd_merge_reads_only_materialized_tables(spark, data_dir, monkeypatch):
    def spy_step(self, history, snapshot, period):
        input_files.extend(history.inputFiles() + snapshot.inputFiles())
        return original_step(self, history, snapshot, period)

    input_files, original_step = [], Type2History.step
    monkeypatch.setattr(Type2History, "step", spy_step)
    actors.actors_scd_incremental(spark, data_dir)
    assert input_files and not any("actor_films" in file for file in input_files)


def test_bucketed_snapshots_advance_without_shuffle(spark, data_dir, tmp_path):
    events = read_raw(spark, data_dir, "web_events")
    days = [date(2023, 3, n) for n in (8, 9, 10)]
    growth.seed_growth(Warehouse(spark, str(tmp_path), "set_up", 5), events, days[0])
    with pytest.raises(ValueError, match="set up with 5 snapshot buckets"):
        Warehouse(spark, str(tmp_path), "reopened", 6)
    reopened = Warehouse(spark, str(tmp_path), "reopened")
    for day in (days[1], days[2], days[2]):
        snapshot = growth.update_growth(reopened, events, day)
    assert_matches_sql(snapshot, GROWTH_ACCOUNTING_STEP, data_dir)
    assert reopened.files(growth.GROWTH).count() == 5 * len(days)
    assert reopened.complete_partitions(growth.GROWTH) == set(days)
    string_id_events = events.withColumn("user_id", F.col("user_id").cast("string"))

    def step_and_check_plan(previous):
        datelists = activity.USER_DATES.step(
            previous, string_id_events, date(2023, 3, 11)
        )
        plan = get_executed_plan(datelists)
        assert "Exchange" not in plan[: plan.index("Bucketed: true")]
        return with_growth_states(datelists, "dates_active")

    reopened.advance(growth.GROWTH, date(2023, 3, 11), step_and_check_plan)


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (growth.retention_curve, 5),
        (growth.active_users_daily, 5),
        (players.player_attribute_scd, 2),
        (traffic.host_calendar_hits, 2),
    ],
)
def test_reports_use_one_scan_and_no_joins(spark, data_dir, report, shuffles):
    plan = get_executed_plan(report(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        1,
        0,
        shuffles,
    )


def test_payloads_are_parsed_once_and_preaggregated_before_session_window(
    spark, data_dir
):
    plan = get_executed_plan(
        messages.build_batch_sessions(read_raw(spark, data_dir, "traffic_messages"))
    )
    assert plan.count("from_json") == 1
    assert re.search(r"Window.*Exchange.*partial_min.*FileScan", plan, re.DOTALL)


def test_bucketed_tables_are_joined_without_shuffle(spark, warehouse):
    inputs = read_raw_tables(spark, get_test_data_dir("sf0.001"), *matches.RAW_TABLES)
    bucketed_dfs = matches.load_bucketed(warehouse, matches.BUCKETED, *inputs)
    day_plan = get_executed_plan(
        matches.read_match_details_for_day(warehouse, date(2016, 1, 1))
    )
    assert "Exchange" not in day_plan
    assert re.search(
        r"PartitionFilters: \[[^\]]*completion_day#\d+ = 2016-01-01", day_plan
    )
    with setting(spark, matches.SHUFFLE_BY_ALL_KEYS, "false"):
        totals_plan = get_executed_plan(matches.aggregate_player_totals(*bucketed_dfs))
    assert re.findall(r"Exchange \w+\((\w+)", totals_plan) == ["player_gamertag"]


@pytest.mark.parametrize("one_huge_match", [False, True])
def test_bucketed_scan_is_used_unless_data_is_skewed(
    spark, warehouse, data_dir, one_huge_match
):
    inputs = read_raw_tables(spark, data_dir, *matches.RAW_TABLES)
    if one_huge_match:
        skewed = spark.range(9000).selectExpr(
            "'a' AS match_id", "md5(id || '') AS player_gamertag"
        )
        inputs[1] = inputs[1].unionByName(skewed, allowMissingColumns=True)
    matches.load_bucketed(warehouse, matches.BUCKETED_FOR_HISTORY, *inputs)
    ranked = matches.rank_matches(
        warehouse, places=20, tables=matches.BUCKETED_FOR_HISTORY
    )
    assert ("Bucketed: true" in get_executed_plan(ranked)) != one_huge_match
    assert_rows(
        ranked, collect_sorted_rows(matches.build_leaderboards(*inputs, places=20))
    )


@pytest.mark.parametrize("limit", [10, 10_000])
def test_dimension_is_broadcast_only_within_size_limit(frame, limit):
    dimension = frame("key int, label string", [(1, "a")])
    joined = join_dimension(frame("key int", [(1,), (None,)]), dimension, "key", limit)
    assert_rows(joined, [(1, "a"), (None, None)])
    assert ("Broadcast" in get_executed_plan(joined)) == (limit > 10)


@pytest.mark.parametrize("limit", [10, 10_000])
def test_stream_lookup_uses_broadcast_or_salted_join(frame, limit):
    df = frame("key int, id int", [*((1, n) for n in range(99)), (None, 99)])
    joined = attach_to_stream(
        df, frame("key int, label string", [(1, "a")]), "key", "id", limit
    )
    assert_rows(joined, [*((1, n, "a") for n in range(99)), (None, 99, None)])
    plan = get_executed_plan(joined)
    assert ("Broadcast" in plan, "_lane" in plan) == (limit > 10, limit == 10)


def test_matches_are_not_broadcast_above_size_limit(spark, warehouse):
    inputs = read_raw_tables(
        spark, get_test_data_dir("sf0.001"), "matches", "match_details"
    )
    costs = match_layouts.compare_joins(
        warehouse, *inputs, broadcast_limit=100
    ).collect()
    metrics = {
        r.strategy: (r.was_run, r.broadcast_rows, r.broadcast_bytes > 100)
        for r in costs
    }
    assert metrics.pop("broadcast") == (False, inputs[0].count(), True)
    assert metrics == dict.fromkeys(["bucketed", "plain"], (True, 0, False))


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    assert get_shared_folder(spark) == spark.conf.get(CHECKPOINT_SETTING)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(spark)
