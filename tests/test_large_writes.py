"""Tests that write tasks stay small enough to sort in memory, regardless of compression ratio."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.balancing import TARGET_TASK_BYTES, Workload
from tallyhouse.plans import event_log
from tallyhouse.sources.raw import SCHEMAS, raw_path, read_raw_tables
from tallyhouse.sources.tables import Table
from tests.support import assert_rows, data_files, sort_rows, collect_sorted_rows

HITS = 80_000
URL_BYTES = 4_000


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory) -> str:
    """Write a day of hits to one small file whose uncompressed URLs exceed the target task size."""
    data_dir = str(tmp_path_factory.mktemp("busy_day"))
    spark.range(0, HITS, 1, 1).selectExpr(
        f"repeat('/', {URL_BYTES}) AS url",
        "string(id % 3) AS host",
        "timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, 0, id) AS event_time",
    ).write.parquet(raw_path(data_dir, "web_events"))
    Table("devices", SCHEMAS["devices"]).no_rows(spark).write.parquet(
        raw_path(data_dir, "devices")
    )
    return data_dir


def test_rebalancing_combines_small_groups_and_splits_large_group(spark):
    df = spark.range(20_000).withColumn(
        "day", F.when(F.col("id") < 4_000, F.col("id") % 40)
    )
    balanced_df = Workload.measure(df, "day", F.lit(TARGET_TASK_BYTES // 1_000)).dealt(
        ["id"]
    )
    assert_rows(balanced_df, collect_sorted_rows(df))
    with_task_df = balanced_df.withColumn("task", F.spark_partition_id())
    assert (
        max(row["count"] for row in with_task_df.groupBy("task").count().collect())
        < 1_200
    )
    day_tasks = collect_sorted_rows(with_task_df.select("day", "task").distinct())
    assert [task for _, task in day_tasks] == sorted(task for _, task in day_tasks)
    assert_rows(Workload.measure(df.limit(0), "day", F.lit(1)).dealt(["id"]), [])


def test_high_volume_day_is_written_to_multiple_sorted_files(
    spark, warehouse, busy_day
):
    events_df = event_log.load_events(
        warehouse, *read_raw_tables(spark, busy_day, "web_events", "devices")
    )
    assert_rows(
        events_df.agg(F.count("*"), F.count_distinct("event_time")), [(HITS, HITS)]
    )
    assert_rows(
        events_df.select("event_date", "event_year").distinct(),
        [(date(2023, 1, 1), 2023)],
    )
    for file in data_files(warehouse.folder(event_log.EVENTS)):
        hosts = pq.ParquetFile(file).read(["host"])["host"].to_pylist()
        assert hosts == sort_rows(hosts) and len(hosts) * URL_BYTES < TARGET_TASK_BYTES


def test_both_layouts_split_high_volume_day_into_same_number_of_files(spark, busy_day):
    sorted_stats, unsorted_stats = (
        event_log.events_layout_comparison(spark, busy_day).sort("layout").collect()
    )
    assert sorted_stats.row_count == unsorted_stats.row_count == HITS
    assert (
        sorted_stats.num_files
        == unsorted_stats.num_files
        > HITS * URL_BYTES / TARGET_TASK_BYTES
    )
