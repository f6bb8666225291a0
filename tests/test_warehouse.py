"""Tests for warehouse guarantees on writes, reruns and failures."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import MissingPartitionError, Table, Warehouse
from tests.support import assert_rows, data_files

NOTES = Table("notes", "period int, id bigint, note string", partition_by=("period",))


@pytest.fixture
def notes(frame):
    return lambda *rows: frame(NOTES.columns, rows)


def test_writes_match_columns_by_name_and_are_visible_to_sql(
    spark, warehouse, frame, notes
):
    def read_with_sql():
        return spark.sql(f"SELECT period, id, note FROM {warehouse.database}.notes")

    assert warehouse.read(NOTES).isEmpty()
    warehouse.append(
        NOTES, frame("note string, extra int, id int, period int", [("a", 0, 7, 1)])
    )
    warehouse.append(NOTES, notes((1, 8, "b"), (None, 9, None)))
    assert_rows(read_with_sql(), [(1, 7, "a"), (1, 8, "b"), (None, 9, None)])
    assert_rows(warehouse.overwrite(NOTES, notes((2, 1, "c"))), [(2, 1, "c")])
    assert_rows(read_with_sql(), [(2, 1, "c")])


def test_partition_can_be_overwritten_from_its_own_data(warehouse, notes):
    stored_df = warehouse.overwrite(NOTES, notes((1, 1, "a"), (2, 1, "b")))
    warehouse.overwrite_partitions(
        NOTES, stored_df.filter("period = 2").withColumn("id", F.lit(5))
    )
    assert_rows(warehouse.read(NOTES), [(1, 1, "a"), (2, 5, "b")])


def test_failed_load_leaves_partition_unchanged(spark, warehouse, notes):
    warehouse.load_partition(NOTES, 1, notes((1, 1, "kept")))
    failing_expr = F.when(F.col("id") == 999, F.raise_error("stopped")).otherwise("new")
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.load_partition(
            NOTES, 1, spark.range(1000).withColumn("note", failing_expr)
        )
    assert_rows(warehouse.read_partition(NOTES, 1), [(1, 1, "kept")])


def test_empty_load_clears_partition_and_marks_it_complete(warehouse, notes):
    warehouse.load_partitions(NOTES, [1, 2], notes((1, 1, "a"), (2, 1, "b")))
    warehouse.load_partitions(NOTES, [2, 3], notes())
    assert warehouse.complete_partitions(NOTES) == {1, 2, 3}
    assert warehouse.read_partition(NOTES, 3).isEmpty()
    assert_rows(warehouse.read(NOTES), [(1, 1, "a")])


def test_advance_requires_previous_partition(warehouse, notes):
    warehouse.seed(NOTES, 5, notes((5, 1, "a")))
    for period in (5, 7):
        with pytest.raises(MissingPartitionError, match=f"partition {period - 1}"):
            warehouse.advance(NOTES, period, lambda previous_df: previous_df)
    assert_rows(
        warehouse.advance(NOTES, 6, lambda previous_df: previous_df), [(6, 1, "a")]
    )


@pytest.mark.parametrize("table", [NOTES, replace(NOTES, bucket_by=("id",), buckets=2)])
def test_table_can_be_reopened_from_storage_in_another_database(
    spark, warehouse, notes, table
):
    warehouse.overwrite(table, notes((1, 1, "a")))
    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_reopened")
    assert_rows(reopened.read(table), [(1, 1, "a")])
    assert_rows(reopened.overwrite(table, notes((2, 2, "b"))), [(2, 2, "b")])


def test_rejects_reopening_table_with_different_bucket_count(spark, warehouse):
    warehouse.create(replace(NOTES, bucket_by=("id",), buckets=4))
    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_reopened")
    with pytest.raises(ValueError, match="stored in 4 buckets, not 2"):
        reopened.read(replace(NOTES, bucket_by=("id",), buckets=2))


def test_rejects_non_warehouse_root_and_mismatched_database_location(
    spark, warehouse, tmp_path
):
    (tmp_path / "events").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, str(tmp_path), "unused")
    with pytest.raises(ValueError, match="exists, but not at"):
        Warehouse(spark, str(tmp_path / "new"), warehouse.database)


def test_root_path_supports_spaces_and_quotes(spark, notes, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's tables"), "oddly_placed")
    assert_rows(warehouse.load_partition(NOTES, 1, notes((1, 1, "a"))), [(1, 1, "a")])
    assert spark.table("oddly_placed.notes").count() == 1


def test_rejects_path_traversal_in_partition_value(warehouse, notes):
    with pytest.raises(ValueError, match="cannot name a partition"):
        warehouse.load_partition(
            replace(NOTES, partition_by=("note",)), "a/../..", notes()
        )


def test_file_stats_match_stored_files(warehouse, notes):
    warehouse.create(NOTES)
    assert_rows(warehouse.file_stats(NOTES), [(0, 0)])
    warehouse.load_partitions(NOTES, [1, 2], notes((1, 1, "a"), (2, 2, "b")))
    files = data_files(warehouse.folder(NOTES))
    assert_rows(
        warehouse.file_stats(NOTES), [(2, sum(file.stat().st_size for file in files))]
    )
