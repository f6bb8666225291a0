"""Tests for date lists, lifecycle states, monthly arrays and the daily jobs that maintain them."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.calendars import fill_with_zeros
from tallyhouse.operators.growth import (
    compute_cohort_retention,
    compute_pooled_retention,
    compute_rolling_active_counts,
    with_growth_states,
)
from tallyhouse.operators.metric_arrays import sum_days
from tallyhouse.plans import activity, growth, monthly_metrics
from tallyhouse.plans.activity import USER_DATES, USERS_NEWEST_FIRST
from tallyhouse.plans.monthly_metrics import ARRAY_METRICS
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import MissingPartitionError, Warehouse
from tests.support import (
    assert_rows,
    assert_stored,
    data_files,
    collect_sorted_rows,
    stopped_before,
)


def march(day: int) -> date:
    return date(2023, 3, day)


@pytest.fixture
def hits(frame):
    """Build March events from ``{user: [days]}``, plus one with a null user and one with a null time."""

    def build_events(days_by_user: dict[int, list[int]]):
        rows = [
            (user, "h", datetime(2023, 3, day, 12))
            for user in days_by_user
            for day in days_by_user[user]
        ]
        edge_case_rows = [(None, "h", datetime(2023, 3, 1)), (99, "h", None)]
        return frame(
            "user_id bigint, host string, event_time timestamp_ntz",
            rows + edge_case_rows,
        )

    return build_events


def test_assigns_all_lifecycle_states(hits):
    datelists = USER_DATES.backfill(hits({1: [1, 2, 2, 12]}), march(12))
    history = with_growth_states(datelists, USER_DATES.dates).sort("date").collect()
    assert [row.daily_active_state for row in history] == (
        ["New", "Retained", "Churned"] + ["Stale"] * 8 + ["Resurrected"]
    )
    assert [row.weekly_active_state for row in history] == (
        ["New"] + ["Retained"] * 8 + ["Churned", "Stale", "Resurrected"]
    )


def test_incremental_loads_match_backfill_rows_and_retention(warehouse, hits):
    events = hits({1: [1, 2], 2: [1, 3, 9], 3: [3]})
    for day in (1, 2, 3, 3):
        growth.update_growth(warehouse, events, march(day))
    incremental_rows = collect_sorted_rows(warehouse.read(growth.GROWTH))
    assert_rows(growth.backfill_growth(warehouse, events, march(3)), incremental_rows)
    cohorts = compute_cohort_retention(
        USER_DATES.active_days(events, march(3)), "user_id", march(3)
    )
    expected_retention = [(0, 3, 3, 1.0), (1, 2, 1, 0.5), (2, 2, 1, 0.5)]
    assert_rows(compute_pooled_retention(cohorts), expected_retention)
    assert_rows(growth.query_retention(warehouse), expected_retention)


def test_rolling_active_counts_include_days_with_empty_windows(hits):
    active_days = USER_DATES.active_days(hits({1: [1, 2], 2: [2, 5]}), march(5))
    counts = compute_rolling_active_counts(
        active_days, "user_id", {"one": 1, "two": 2}, march(5)
    )
    expected = [(1, 1), (2, 2), (0, 2), (0, 0), (1, 1)]
    assert_rows(
        counts, [(march(day), *pair) for day, pair in enumerate(expected, start=1)]
    )


def test_zero_fills_leading_interior_and_trailing_gaps(frame):
    totals = frame("key string, period int, value bigint", [(None, 4, 7), (None, 8, 9)])
    filled = fill_with_zeros(totals, ["key"], "period", since=2, through=10, step=2)
    assert_rows(filled.drop("key"), [(2, 0), (4, 7), (6, 0), (8, 9), (10, 0)])


def test_catch_up_reprocesses_partial_day_and_skips_complete_days(warehouse, hits):
    events = hits({1: [1, 3], 2: [2]})
    with pytest.raises(MissingPartitionError):
        growth.catch_up(warehouse, events, march(3))
    growth.seed_daily_models(warehouse, events, march(1))
    seed_files = data_files(warehouse.root)
    # Simulate a failure that leaves incorrect rows in two models and unpublished files in the third.
    with stopped_before(
        VersionedTable, "_show", lambda versioned, *_: versioned.table == growth.GROWTH
    ):
        growth.catch_up(warehouse, hits({7: [2]}), march(2))

    assert growth.catch_up(warehouse, events, march(3)) == [march(2), march(3)]
    files_after_catch_up = data_files(warehouse.root)
    assert seed_files < files_after_catch_up
    bitmasks = warehouse.read_partition(activity.USER_DATELIST_INT, march(3))
    assert_rows(
        bitmasks.select("user_id", "datelist_int"), [(1, 0xA0000000), (2, 0x40000000)]
    )
    assert growth.catch_up(warehouse, events, march(3)) == []
    assert data_files(warehouse.root) == files_after_catch_up


def test_upsert_sets_daily_elements_and_preserves_other_data(
    warehouse, frame, hits, caplog
):
    unrelated_rows = [
        (5, march(1), "logins", [9.0]),
        (5, date(2023, 2, 1), "site_hits", [8.0]),
    ]
    warehouse.overwrite(ARRAY_METRICS, frame(ARRAY_METRICS.columns, unrelated_rows))
    for day in (3, 4, 4):
        monthly_metrics.upsert_array_metrics(warehouse, hits({1: [3, 3]}), march(day))
    with_late_hit = monthly_metrics.upsert_array_metrics(
        warehouse, hits({2: [2]}), march(2)
    )
    upserted_rows = [
        (1, march(1), "site_hits", [0, 0, 2, 0]),
        (2, march(1), "site_hits", [0, 1, 0, 0]),
    ]
    assert_rows(with_late_hit, unrelated_rows + upserted_rows)
    assert caplog.messages == [
        "The 2 days before 2023-03-03 are not stored, and show as 0"
    ]


def test_upsert_does_not_truncate_arrays_of_inconsistent_length(
    warehouse, frame, hits, caplog
):
    arrays = [
        (1, march(1), "site_hits", [1.0]),
        (2, march(1), "site_hits", [1.0, 2.0, 3.0, 4.0]),
    ]
    warehouse.overwrite(ARRAY_METRICS, frame(ARRAY_METRICS.columns, arrays).coalesce(1))
    result = monthly_metrics.upsert_array_metrics(
        warehouse, hits({2: [2] * 7}), march(2)
    )
    assert_rows(
        result.select("user_id", "metric_array"), [(1, [1, 0, 0, 0]), (2, [1, 7, 3, 4])]
    )
    assert "Arrays of 1 to 4 days" in caplog.text


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (monthly_metrics.upsert_array_metrics, ARRAY_METRICS),
        (monthly_metrics.upsert_host_activity, monthly_metrics.HOST_ACTIVITY),
        (monthly_metrics.load_visitor_sketches, monthly_metrics.VISITOR_SKETCHES),
    ],
)
def test_interrupted_upsert_is_atomic_even_on_first_day_of_month(
    spark, hits, load, table
):
    events, interrupted, reference = hits({1: [1, 2]}), *map(
        Warehouse.scratch, [spark] * 2
    )
    february_events = events.withColumn(
        "event_time", F.col("event_time") - F.expr("INTERVAL 28 DAYS")
    )
    for day in (1, 2):
        with stopped_before(
            VersionedTable,
            "_show",
            lambda _, version, ddl_command: ddl_command == "ALTER",
        ):
            load(interrupted, events, march(day))
        assert_stored(interrupted, table, collect_sorted_rows(reference.read(table)))
        for batch, run_date in (
            (february_events, date(2023, 2, day)),
            (events, march(day)),
        ):
            for warehouse in (interrupted, reference):
                load(warehouse, batch, run_date)
            assert_stored(
                interrupted, table, collect_sorted_rows(reference.read(table))
            )


@pytest.mark.parametrize("buckets", [None, 2])
def test_late_events_restate_subsequent_snapshots_idempotently(
    spark, hits, tmp_path, buckets
):
    warehouse = Warehouse(spark, str(tmp_path), f"late_{buckets}", buckets)
    table = USERS_NEWEST_FIRST
    for day in (1, 2, 3):
        activity.update_user_datelists(
            warehouse, hits({1: [1, 3], 2: [2]}), march(day), newest_first=True
        )
    original_rows = collect_sorted_rows(warehouse.read(table))
    late_events = hits({1: [2], 2: [2], 3: [3, 4]})
    first_day_files = data_files(warehouse.folder(table) / "date=2023-03-01")
    with stopped_before(VersionedTable, "_show"):
        activity.restate_user_datelists(warehouse, late_events, newest_first=True)
    assert_stored(warehouse, table, original_rows)
    assert warehouse.read_partition(table, march(2)).count() == 2

    expected = [
        (1, march(2), [march(2), march(1)], "changed"),
        (1, march(3), [march(3), march(2), march(1)], "changed"),
        *((2, march(day), [march(2)], "unchanged") for day in (2, 3)),
        (3, march(3), [march(3)], "added"),
    ]
    assert_rows(
        activity.restate_user_datelists(warehouse, late_events, newest_first=True),
        expected,
    )
    rerun_result = activity.restate_user_datelists(
        warehouse, late_events, newest_first=True
    )
    assert_rows(rerun_result, [(*row[:3], "unchanged") for row in expected])
    assert first_day_files < data_files(warehouse.root)
    assert warehouse.complete_partitions(table) == {march(1), march(2), march(3)}


def test_reports_inconsistent_array_lengths_within_month(warehouse, frame, caplog):
    arrays = [(1, march(1), "site_hits", [1.0]), (2, march(1), "site_hits", [1.0, 2.0])]
    warehouse.overwrite(ARRAY_METRICS, frame(ARRAY_METRICS.columns, arrays))
    profile = monthly_metrics.check_array_lengths(warehouse)
    assert_rows(profile, [(march(1), 1, 1), (march(1), 2, 1)])
    assert "2023-03-01 have the lengths [1, 2]" in caplog.text


def test_hit_arrays_preserve_nulls_and_reset_each_month(warehouse, frame, hits):
    february_events = frame(
        "user_id bigint, event_time timestamp_ntz", [(8, datetime(2023, 2, 28))]
    )
    monthly_metrics.seed_monthly_hits(warehouse, february_events, date(2023, 2, 28))
    for day in (1, 2, 3):
        snapshot = monthly_metrics.update_monthly_hits(
            warehouse, hits({1: [2, 2]}), march(day)
        )
    assert_rows(snapshot, [(1, [None, 2, None], march(1), march(2), march(3))])
    summary = monthly_metrics.summarise_monthly_hits(
        warehouse, march(3), keep_nulls=True
    )
    assert_rows(summary, [(march(3), march(1), None, 2, None)])


def test_out_of_bounds_days_count_as_zero(frame):
    arrays = frame(
        "month_start string, hit_array array<bigint>",
        [("2023-03-01", [0, 1, 3]), ("2023-03-01", [1, 2, 3]), ("2023-04-01", [])],
    )
    sums = sum_days(arrays, ["month_start"], "hit_array", monthly_metrics.FIRST_DAYS)
    assert_rows(sums, [("2023-03-01", 1, 3, 6), ("2023-04-01", 0, 0, 0)])


def test_incrementally_loaded_sketches_count_distinct_visitors(warehouse, hits):
    events = hits({1: [2, 3], 2: [3]})
    events = events.withColumn(
        "host", F.when(F.isnull("user_id"), "unvisited").otherwise("h")
    )
    for day in (1, 2, 3, 3):
        monthly_metrics.load_visitor_sketches(warehouse, events, march(day))
    expected = [("h", march(1), 3, 2), ("unvisited", march(1), 1, 0)]
    assert_rows(monthly_metrics.estimate_monthly_visitors(warehouse), expected)
