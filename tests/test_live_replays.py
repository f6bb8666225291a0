"""Tests that live jobs drop the same hits as their reference SQL on synthetic out-of-order data."""

import json
import random
from datetime import UTC, datetime, timedelta

import pytest

from tallyhouse.sources.raw import SCHEMAS, raw_path
from tallyhouse.streaming import reports, reports_sql
from tests.support import assert_matches_sql, get_test_data_dir, run_duckdb

# Boundaries between consecutive batches.
CUTOFF_TIMES = [
    datetime(2023, 3, 30, 16, tzinfo=UTC),
    reports.HANDOVER,
    datetime(2023, 3, 31, tzinfo=UTC),
]
DELAYS = [0, 0, 1, 14, 15, 16, 45, 60, 299, 300, 315, 900, -4, -15, -40]
LIVE_REFERENCE_SQL = {
    reports.stream_late_drop: reports_sql.STREAM_LATE_DROP,
    reports.stream_bounded_clock: reports_sql.STREAM_BOUNDED_CLOCK,
    reports.stream_backlog_to_live: reports_sql.STREAM_BACKLOG_TO_LIVE,
    reports.stream_sessions_live: reports_sql.STREAM_SESSIONS_LIVE,
    reports.stream_live_totals: reports_sql.STREAM_LIVE_TOTALS,
}


@pytest.fixture(scope="module")
def unruly(frame, tmp_path_factory) -> str:
    """Write early and late hits around each cutoff; one before the last is dated a year ahead."""
    rng, rows = random.Random(7), []
    arrival_times = (
        cutoff + timedelta(seconds=n)
        for cutoff in CUTOFF_TIMES
        for n in range(-900, 900, 5)
    )
    for message_id, received_at in enumerate(arrival_times):
        is_far_future = received_at == CUTOFF_TIMES[-1] - timedelta(minutes=1)
        delay = (
            timedelta(days=-365)
            if is_far_future
            else timedelta(seconds=rng.choice(DELAYS))
        )
        hit = {
            "host": rng.choice(["a", "b", None]),
            "ip": f"0.0.0.{rng.randrange(12)}",
            "event_time": f"{received_at - delay:%Y-%m-%dT%H:%M:%S}.000Z",
        }
        rows.append((message_id, received_at, json.dumps(hit)))
    data_dir = str(tmp_path_factory.mktemp("unruly"))
    frame(SCHEMAS["traffic_messages"], rows).write.parquet(
        raw_path(data_dir, "traffic_messages")
    )
    return data_dir


@pytest.mark.parametrize("report", LIVE_REFERENCE_SQL)
def test_live_report_matches_reference_sql(spark, unruly, report):
    assert_matches_sql(report(spark, unruly), LIVE_REFERENCE_SQL[report], unruly)


def test_live_totals_are_exact_for_large_batches(spark):
    data_dir = get_test_data_dir("sf0.1")
    totals = reports.stream_live_totals(spark, data_dir)
    assert_matches_sql(totals, reports_sql.STREAM_LIVE_TOTALS, data_dir)


def test_bounded_clock_retains_hits_after_future_dated_event(unruly):
    def count_hits(sql: str) -> int:
        return sum(run_duckdb(sql, unruly)["num_hits"].to_pylist())

    bounded_count = count_hits(reports_sql.STREAM_BOUNDED_CLOCK)
    assert count_hits(reports_sql.STREAM_LATE_DROP) + 80 < bounded_count
    assert bounded_count < count_hits(reports_sql.STREAM_HITS_BY_HOST)
