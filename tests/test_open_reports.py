"""Tests for report invariants beyond exact row equality: ordering, error bounds and sizes."""

import json
import shutil
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tallyhouse.plans import (
    device_usage,
    device_usage_sql,
    event_log,
    event_log_sql,
    games,
    graph,
    match_layouts,
    matches_sql,
    messages,
    messages_sql,
    monthly_metrics,
    monthly_metrics_sql,
    traffic,
)
from tallyhouse.sources.raw import raw_path
from tallyhouse.streaming import reports, reports_sql
from tallyhouse.streaming.jobs import SESSION_GAP
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows, run_duckdb


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (games.player_bail_rate, "bail_pct"),
        (graph.graph_player_max_points, "max_pts"),
        (traffic.device_hits_dashboard, "number_of_hits"),
    ],
)
def test_rankings_are_sorted_descending(spark, data_dir, report, column):
    values = [row[column] for row in report(spark, data_dir).collect()]
    assert values == sort_rows(values)[::-1]


def test_global_sort_numbers_every_event_in_order(spark, data_dir):
    result = event_log.events_global_sort(spark, data_dir).toArrow()
    positions = result.select(["position", "event_date", "host"])
    assert_matches_sql(positions, event_log_sql.SORT_POSITIONS, data_dir)
    assert_matches_sql(
        result.drop(["position", "event_date"]), "FROM web_events", data_dir
    )


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(
        monthly_metrics.unique_visitors_approx(spark, data_dir)
    )
    exact = collect_sorted_rows(
        run_duckdb(monthly_metrics_sql.EXACT_MONTHLY_VISITORS, data_dir)
    )
    for (*actual_key, estimate), (*expected_key, visitors) in zip(
        estimates, exact, strict=True
    ):
        assert actual_key == expected_key
        assert abs(estimate - visitors) <= 0.05 * visitors


def test_session_quantiles_are_observed_durations_within_rank_tolerance(
    spark, data_dir
):
    durations = dict(
        collect_sorted_rows(run_duckdb(messages_sql.SESSION_DURATIONS, data_dir))
    )
    result = collect_sorted_rows(messages.session_length_quantiles(spark, data_dir))
    assert {row[0] for row in result} == durations.keys()
    for host, count, *quantiles in result:
        assert count == len(durations[host])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations[host]
            assert (
                sum(d <= value for d in durations[host]) >= (probability - 0.01) * count
            )
            assert (
                sum(d < value for d in durations[host]) <= (probability + 0.01) * count
            )


@pytest.fixture
def with_straggler(frame, data_dir, tmp_path):
    """Copy the messages and append a synthetic one that is a day late for any batch boundary."""
    table_path = raw_path(str(tmp_path), "traffic_messages")
    shutil.copytree(raw_path(data_dir, "traffic_messages"), table_path)
    payload = json.dumps(
        {"host": "straggler", "event_time": "2023-03-30T13:00:00.000Z"}
    )
    late_rows = [(2**63 - 1, reports.HANDOVER + timedelta(days=1), payload)]
    schema = "message_id bigint, received_at timestamp, payload string"
    frame(schema, late_rows).write.parquet(table_path, mode="append")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.stream_late_drop, reports_sql.LIVE_COUNT_BOUNDS),
        (reports.stream_backlog_to_live, reports_sql.HANDOVER_COUNT_BOUNDS),
    ],
    ids=["live", "backlog_to_live"],
)
def test_live_counts_drop_only_late_hits(spark, with_straggler, report, sql):
    result = collect_sorted_rows(report(spark, with_straggler))
    counts = {(start, host): hits for start, host, hits in result}
    bounds = collect_sorted_rows(run_duckdb(sql, with_straggler))
    assert len(counts) == len(result)
    assert counts.keys() <= {row[:2] for row in bounds}
    for start, host, on_time_count, total_count in bounds:
        assert on_time_count <= counts.get((start, host), 0) <= total_count
    assert sum(counts.values()) < sum(total_count for *_, total_count in bounds)
    assert "straggler" not in {host for _, host in counts}


def test_live_sessions_are_disjoint_and_only_late_hits_cause_drops_or_splits(
    spark, data_dir
):
    sessions = defaultdict(list)
    hits = defaultdict(list)
    for ip, host, start, end, num_hits in collect_sorted_rows(
        reports.stream_sessions_live(spark, data_dir)
    ):
        sessions[ip, host].append((start, end - SESSION_GAP, num_hits))
    for ip, host, *hit in collect_sorted_rows(
        run_duckdb(reports_sql.LIVE_SESSION_HITS, data_dir)
    ):
        hits[ip, host].append(hit)
    assert sessions.keys() <= hits.keys()
    for key, key_hits in hits.items():
        on_time = [ts for ts, is_late in key_hits if not is_late]
        assert all(earlier[1] < later[0] for earlier, later in pairwise(sessions[key]))
        for first, last, num_hits in sessions[key]:
            session_times = [ts for ts, _ in key_hits if first <= ts <= last]
            assert (session_times[0], session_times[-1]) == (first, last)
            assert (
                sum(first <= ts <= last for ts in on_time)
                <= num_hits
                <= len(session_times)
            )
        for ts, next_ts in pairwise([*on_time, *on_time[-1:]]):
            min_end = next_ts if next_ts - ts <= SESSION_GAP else ts
            assert any(
                first <= ts <= min_end <= last for first, last, _ in sessions[key]
            )


def test_device_pages_respect_page_size_and_contain_each_user_once(spark, data_dir):
    pages = collect_sorted_rows(
        device_usage.device_user_pages(spark, data_dir, page_size=20)
    )
    users_by_device = defaultdict(list)
    for device, device_type, _, users in pages:
        users_by_device[device, device_type] += users
    expected = collect_sorted_rows(
        run_duckdb(device_usage_sql.DEVICE_USER_ROLLUP, data_dir)
    )
    assert users_by_device == {row[:2]: row[2] for row in expected}
    assert (
        max(len(row[3]) for row in pages)
        == 20
        < max(len(row[2]) for row in expected) / 2
    )


def test_compaction_preserves_counts_and_leaves_one_file_per_day(spark, data_dir):
    result = reports.stream_sink_compaction(spark, data_dir).toArrow()
    assert_matches_sql(
        result.select(range(4)), reports_sql.EVENTS_AROUND_COMPACTION, data_dir
    )
    days = result.to_pylist()
    for day in days:
        assert (
            day["files_after"]
            == (day["compacted_rows"] > 0)
            == (day["bytes_after"] > 0)
        )
    assert sum(day["files_before"] for day in days) > sum(
        day["files_after"] for day in days
    )


def test_sorted_events_take_less_space(spark, data_dir):
    sorted_stats, unsorted_stats = (
        event_log.events_layout_comparison(spark, data_dir).sort("layout").collect()
    )
    expected = run_duckdb(event_log_sql.EVENTS_PARTITIONED_LOAD, data_dir).num_rows
    assert (sorted_stats.layout, unsorted_stats.layout) == ("sorted", "unsorted")
    assert sorted_stats.row_count == unsorted_stats.row_count == expected
    assert sorted_stats.num_files == unsorted_stats.num_files > 0
    assert 0 < sorted_stats.size_bytes < unsorted_stats.size_bytes


def test_sort_order_search_flags_smallest_layout(spark, data_dir):
    layouts = match_layouts.match_sort_order_search(spark, data_dir).collect()
    expected = run_duckdb(matches_sql.MATCH_STAR_AGGREGATE, data_dir).num_rows
    assert {row.layout: row.row_count for row in layouts} == dict.fromkeys(
        match_layouts.SORT_ORDERS, expected
    )
    (smallest,) = (row for row in layouts if row.is_smallest)
    assert smallest.size_bytes == min(row.size_bytes for row in layouts)


def test_join_strategies_report_expected_joined_shuffled_and_broadcast_rows(
    spark, data_dir
):
    report = match_layouts.match_join_comparison(spark, data_dir)
    costs = {row.strategy: row for row in report.collect()}
    num_matches, num_details, num_joined = (
        run_duckdb(f"FROM {relation}", data_dir).num_rows
        for relation in (
            "matches",
            "match_details",
            "matches JOIN match_details USING (match_id)",
        )
    )
    counts = {
        name: (r.joined_rows, r.shuffled_rows, r.broadcast_rows)
        for name, r in costs.items()
    }
    assert counts == {
        "bucketed": (num_joined, 0, 0),
        "plain": (num_joined, num_matches + num_details, 0),
        "broadcast": (num_joined, 0, num_matches),
    }


def test_lookup_coverage_accounts_for_every_message(spark, data_dir):
    coverage = {
        row[0]: row[2]
        for row in collect_sorted_rows(messages.ip_lookup_coverage(spark, data_dir))
    }
    expected = Counter()
    for ip, count, *_, geodata in collect_sorted_rows(
        run_duckdb(messages_sql.IP_GEOLOCATION, data_dir)
    ):
        expected[
            "located" if geodata != "{}" else "ipv6" if ":" in ip else "other"
        ] += count
    assert coverage.pop("located") == expected["located"]
    assert coverage.pop("unlisted_ipv6") == expected["ipv6"]
    assert coverage.keys() == {"unlisted_ipv4", "padded", "malformed"}
    assert sum(coverage.values()) == expected["other"]
