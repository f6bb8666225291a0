"""Tests that versioned table writes are atomic for both library and SQL readers."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.quality import primary_key
from tallyhouse.sources import versions
from tallyhouse.sources.compaction import compact
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.support import (
    assert_rows,
    assert_stored,
    data_files,
    sort_rows,
    local_path,
    collect_sorted_rows,
    stopped_before,
)

NOTES = Table(
    "notes", "period int, id bigint, note string", ("period",), versioned=True
)
OLD = [(1, 1, "old"), (2, 1, "old"), (None, 1, "old")]
NEW = [(1, 1, "new"), (3, 1, "new"), (None, 2, "new")]


@pytest.fixture
def notes(frame):
    return lambda *rows: frame(NOTES.columns, rows)


def open_in_other_database(warehouse: Warehouse) -> Warehouse:
    return Warehouse(
        warehouse.spark, warehouse.root.path, f"{warehouse.database}_other"
    )


@pytest.mark.parametrize(
    ("owner", "step", "seen"),
    [
        (Folder, "write_note", OLD),
        (VersionedTable, "_show", OLD),
        (VersionedTable, "_save", NEW),
    ],
)
def test_interrupted_write_is_atomic_for_all_readers(
    warehouse, notes, owner, step, seen
):
    warehouse.overwrite(NOTES, notes(*OLD))
    with stopped_before(owner, step):
        warehouse.rewrite_partitions(
            NOTES, [(1,), (2,), (3,), (None,)], lambda _: notes(*NEW)
        )
    assert_stored(warehouse, NOTES, seen)
    warehouse.append(NOTES, notes((9, 9, "unrelated")))
    assert_stored(warehouse, NOTES, [*seen, (9, 9, "unrelated")])
    assert_rows(
        open_in_other_database(warehouse).read(NOTES), [*seen, (9, 9, "unrelated")]
    )


def test_truncated_manifest_falls_back_to_previous_version(warehouse, notes):
    warehouse.overwrite(NOTES, notes(*OLD))
    with stopped_before(VersionedTable, "_save"):
        warehouse.overwrite(NOTES, notes(*NEW))
    # Simulate a crash partway through writing the manifest.
    (warehouse.root / "_notes.versions").write_note("even", '{"number": 2, "rec')
    restarted = open_in_other_database(warehouse)
    assert_rows(restarted.read(NOTES), OLD)
    restarted.append(NOTES, notes((9, 9, "later")))
    assert_rows(warehouse.read(NOTES), [*OLD, (9, 9, "later")])


def test_reads_use_snapshot_isolation_and_partition_pruning(spark, warehouse, notes):
    snapshot_df = warehouse.overwrite(NOTES, notes(*OLD))
    warehouse.overwrite_partitions(NOTES, notes(*NEW))
    assert_rows(snapshot_df, OLD)
    for file in data_files(warehouse.folder(NOTES) / "period=2"):
        file.write_text("made up to be unreadable")
    sql_df = spark.sql(f"SELECT * FROM {warehouse.sql_name(NOTES)} WHERE period = 1")
    assert_rows(sql_df, NEW[:1])


def test_upsert_rewrites_only_changed_partitions(warehouse, notes):
    table = replace(NOTES, rules=primary_key("period", "id"))
    merge_funcs = {"note": F.concat}
    warehouse.overwrite(table, notes((1, 1, "a"), (1, 2, "b"), (2, 1, "c")))
    unchanged_files = data_files(warehouse.folder(table) / "period=2")
    warehouse.upsert(
        table,
        notes((1, 2, "+"), (1, 3, "d"), (3, 1, "e")),
        ["period", "id"],
        merge_funcs,
    )
    expected = [(1, 1, "a"), (1, 2, "b+"), (1, 3, "d"), (2, 1, "c"), (3, 1, "e")]
    with pytest.raises(PySparkException, match=r"breaks unique\(period, id\)"):
        warehouse.upsert(
            table, notes((1, 1, "x"), (1, 1, "y")), ["period", "id"], merge_funcs
        )
    assert_stored(warehouse, table, expected)
    assert data_files(warehouse.folder(table) / "period=2") == unchanged_files


def test_partition_values_support_special_characters(warehouse, notes):
    table = replace(NOTES, partition_by=("note", "period"))
    rows = [(-1, 1, "it's 50% a/b+c=\\"), (None, 2, None)]
    warehouse.overwrite(table, notes(*rows))
    assert_stored(warehouse, table, rows)
    assert_rows(
        warehouse.files(table).select("period", "note"), [row[::2] for row in rows]
    )
    warehouse.overwrite(table, notes())
    assert warehouse.versions(table).discard_retired() == []
    assert not data_files(warehouse.root)
    assert_rows(warehouse.file_stats(table), [(0, 0)])


def test_cleanup_deletes_only_folders_written_by_current_run(
    warehouse, notes, monkeypatch
):
    warehouse.overwrite(NOTES, notes(OLD[0]))
    (previous_run_file,) = data_files(warehouse.root)
    monkeypatch.setattr(versions, "_WRITTEN", {})
    monkeypatch.setattr(versions, "GRACE_SECONDS", 0)
    for _ in range(2):
        warehouse.overwrite(NOTES, notes(NEW[0]))
    assert warehouse.versions(NOTES).discard_retired() == [
        f"file:{previous_run_file.parent}"
    ]
    assert previous_run_file.exists() and len(data_files(warehouse.root)) == 2


def test_rejects_reading_unversioned_table_as_versioned(warehouse, notes):
    warehouse.overwrite(replace(NOTES, versioned=False), notes(*OLD))
    with pytest.raises(ValueError, match="holds files, but no list"):
        open_in_other_database(warehouse).read(NOTES)


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_compaction_merges_into_sorted_files_and_is_idempotent(
    spark, warehouse, partition_by
):
    table = Table(
        "log", "day date, host string", partition_by, ("host",), versioned=True
    )
    day = F.when(F.col("id") % 50 > 0, date(2023, 1, 1)).alias("day")
    for n in range(3):
        host = F.md5(F.col("id").cast("string")).alias("host")
        warehouse.append(table, spark.range(n, 12_000, 3, 8).select(day, host))
    original_rows = collect_sorted_rows(warehouse.read(table))
    with stopped_before(VersionedTable, "_show"):
        compact(warehouse, table, 150_000)
    assert_stored(warehouse, table, original_rows)

    compact(warehouse, table, 150_000)
    assert warehouse.versions(table).discard_retired() == []
    assert_stored(warehouse, table, original_rows)
    files = data_files(warehouse.root)
    assert len(files) == 3 + len(partition_by)
    for file in files:
        hosts = pq.ParquetFile(file).read(["host"])["host"].to_pylist()
        assert hosts == sort_rows(hosts) and file.stat().st_size < 150_000
    paths_before_rerun = set(local_path(warehouse.root).rglob("*"))
    compact(warehouse, table, 150_000)
    assert set(local_path(warehouse.root).rglob("*")) == paths_before_rerun


@pytest.mark.parametrize(
    ("file_bytes", "expected"), [(16 * 2**20, 2), (128 * 2**20, 1)]
)
def test_compaction_sorts_large_partition_in_parallel_unless_files_would_be_too_small(
    spark, warehouse, file_bytes, expected
):
    table = Table(
        "log", "id bigint, host int, site string", ("site",), ("host",), versioned=True
    )
    df = spark.range(0, 1_200_000, 1, 8).selectExpr(
        "id", "id % 7 AS host", "'a:b/c+' AS site"
    )
    warehouse.append(table, df)
    compact(warehouse, table, file_bytes)
    warehouse.versions(table).discard_retired()
    files = data_files(warehouse.root)
    assert len(files) == expected
    for file in files:
        hosts = pq.ParquetFile(file).read(["host"])["host"].to_pylist()
        assert hosts == sorted(hosts) and len(hosts) < 1_210_000 / expected
    checksum_aggs = F.count("*"), F.sum(F.hash(*table.schema.names))
    assert_rows(
        warehouse.read(table).agg(*checksum_aggs),
        collect_sorted_rows(table.conform(df).agg(*checksum_aggs)),
    )
    compact(warehouse, table, file_bytes)
    assert data_files(warehouse.root) == files


def test_compaction_writes_one_file_per_bucket(spark, warehouse):
    table = Table("ids", "id bigint", bucket_by=("id",), buckets=3, versioned=True)
    warehouse.append(table, spark.range(0, 100, 1, 4))
    compact(warehouse, table)
    assert warehouse.files(table).count() == 3
    assert_stored(warehouse, table, [(n,) for n in range(100)])
