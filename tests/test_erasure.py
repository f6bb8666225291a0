"""Tests that erased users are removed from all data files and not reintroduced by later loads."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import MODULES
from tallyhouse.plans import activity, growth, monthly_metrics, publishing
from tallyhouse.plans.erasure import PERSONAL_TABLES, erase_listed_users, erase_users
from tallyhouse.plans.maintenance import list_unreferenced_folders
from tallyhouse.plans.monthly_metrics import ARRAY_METRICS
from tallyhouse.plans.publishing import EVENT_LOG
from tallyhouse.sources import versions
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.support import (
    assert_rows,
    assert_stored,
    data_files,
    collect_sorted_rows,
    stopped_before,
)

TABLES = (EVENT_LOG, growth.GROWTH, ARRAY_METRICS)
ERASED_USER_ID = 2**53 + 1
DAYS = {ERASED_USER_ID: [1, 1, 3, None], ERASED_USER_ID - 1: [1, 2, 3], None: [1, None]}


def march(day: int) -> date:
    return date(2023, 3, day)


@pytest.fixture
def events(frame):
    hits = (
        (user, day and datetime(2023, 3, day)) for user in DAYS for day in DAYS[user]
    )
    return frame(
        SCHEMAS["web_events"], [("/", None, user, 1, "h", time) for user, time in hits]
    )


@pytest.fixture
def requests(frame):
    return frame(
        "user_id bigint", [(ERASED_USER_ID,), (ERASED_USER_ID,), (None,), (404,)]
    )


def load_history(warehouse: Warehouse, events) -> None:
    publishing.load_event_log(warehouse, events, march(2))
    growth.seed_growth(warehouse, events, march(2))
    for day in (1, 2):
        monthly_metrics.upsert_array_metrics(warehouse, events, march(day))


def load_next_day(warehouse: Warehouse, events) -> None:
    publishing.load_event_day(warehouse, events, march(3))
    growth.update_growth(warehouse, events, march(3))
    monthly_metrics.upsert_array_metrics(warehouse, events, march(3))


def test_interrupted_erasure_completes_on_retry_and_persists_across_loads(
    spark, warehouse, events, requests, tmp_path
):
    target_warehouse = Warehouse(spark, str(tmp_path), "erasing", snapshot_buckets=2)
    retained_events = events.filter(f"user_id IS DISTINCT FROM {ERASED_USER_ID}")
    load_history(target_warehouse, events)
    original_metrics = collect_sorted_rows(target_warehouse.read(ARRAY_METRICS))
    unaffected_files = data_files(
        target_warehouse.folder(EVENT_LOG) / "event_date=2023-03-02"
    )
    with stopped_before(
        versions.VersionedTable, "_show", lambda v, *_: v.table == ARRAY_METRICS
    ):
        erase_users(target_warehouse, requests, TABLES)
    assert_stored(target_warehouse, ARRAY_METRICS, original_metrics)

    partition_spec = [("metric_name", "site_hits"), ("month_start", "2023-03-01")]
    assert_rows(
        erase_users(target_warehouse, requests, TABLES),
        [("array_metrics", partition_spec, 1)],
    )
    files_after_erasure = data_files(target_warehouse.root)
    assert erase_users(target_warehouse, requests).isEmpty()
    assert unaffected_files < files_after_erasure == data_files(target_warehouse.root)

    load_next_day(target_warehouse, events)
    load_history(warehouse, retained_events)
    load_next_day(warehouse, retained_events)
    for table in TABLES:
        assert_stored(
            target_warehouse, table, collect_sorted_rows(warehouse.read(table))
        )
        for file in data_files(target_warehouse.folder(table)):
            user_ids = pq.ParquetFile(file).read(["user_id"])["user_id"].to_pylist()
            assert str(ERASED_USER_ID) not in map(str, user_ids)


def test_restatement_ignores_late_events_from_erased_users(warehouse, events, requests):
    erase_users(warehouse, requests)
    activity.seed_user_datelists(warehouse, events, march(3))
    restated = activity.restate_user_datelists(warehouse, events).select(
        "user_id", "restatement"
    )
    assert_rows(restated, [(ERASED_USER_ID - 1, "unchanged")])


def test_reports_unreferenced_folders_from_previous_runs(
    warehouse, events, tmp_path, monkeypatch, caplog
):
    publishing.load_event_day(warehouse, events, march(3))
    (folder,) = {file.parent for file in data_files(warehouse.root)}
    monkeypatch.setattr(versions, "_WRITTEN", {})
    (tmp_path / "ids.txt").write_text(f"{ERASED_USER_ID}\n")
    erase_listed_users(warehouse, str(tmp_path / "ids.txt"))
    assert_rows(warehouse.read(EVENT_LOG).select("user_id"), [(ERASED_USER_ID - 1,)])
    assert (
        list_unreferenced_folders(warehouse) == f"file:{folder}"
        and str(folder) in caplog.text
    )


def test_erasure_covers_all_personal_tables_and_rejects_others(warehouse, requests):
    declared_tables = {
        t for module in MODULES for t in vars(module).values() if isinstance(t, Table)
    }
    assert {table for table in declared_tables if table.personal} == set(
        PERSONAL_TABLES
    )
    with pytest.raises(ValueError, match="back into hosts_cumulated"):
        erase_users(warehouse, requests, [activity.HOSTS_CUMULATED])
