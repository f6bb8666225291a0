"""Device usage: a staging table of user-device pairs, with rollups by user and by device.

The event log is scanned once to build the staging table, which feeds both rollups. Anonymous
events are excluded; events without a device are grouped under a null ``device_id``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach
from tallyhouse.operators.sequences import with_preceding_sum
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse

STAGED_USAGE = Table(
    "events_aggregated_staging",
    "user_id bigint, device_id bigint, event_counts bigint, host_array array<string>, ds string",
    partition_by=("ds",),
    personal=True,
)
USER_ROLLUP = Table(
    "user_device_rollup",
    "user_id bigint, total_hits bigint, max_device_hits bigint, devices array<bigint>",
)
DEVICE_PAGES = Table(
    "device_user_pages",
    "device_id bigint, device_type string, page bigint, users array<bigint>",
)


def aggregate_usage(web_events: DataFrame) -> DataFrame:
    """Count events and collect distinct hosts per identified user and device."""
    return (
        web_events.filter(F.isnotnull("user_id"))
        .groupBy("user_id", "device_id", "host")
        .count()
        .groupBy("user_id", "device_id")
        .agg(
            F.sum("count").alias("event_counts"),
            F.sort_array(F.collect_list("host")).alias("host_array"),
        )
    )


def aggregate_devices_per_user(staged_usage: DataFrame) -> DataFrame:
    """Return each user's total hits, maximum hits on a single device, and sorted device list."""
    return staged_usage.groupBy("user_id").agg(
        F.sum("event_counts").alias("total_hits"),
        F.max("event_counts").alias("max_device_hits"),
        F.sort_array(F.collect_list("device_id")).alias("devices"),
    )


def paginate_users_per_device(
    staged_usage: DataFrame, devices: DataFrame, page_size: int = 100_000
) -> DataFrame:
    """Split each non-null device's users, in ascending order, into 0-based pages of ``page_size``.

    The data is skewed: a popular device has a large share of all users, too many for one row or
    task.
    """
    device_users = staged_usage.filter(F.isnotnull("device_id")).select(
        "device_id", "user_id"
    )
    return (
        with_preceding_sum(device_users, "device_id", ["user_id"], F.lit(1), "rank")
        .groupBy("device_id", F.floor(F.col("rank") / page_size).alias("page"))
        .agg(F.sort_array(F.collect_list("user_id")).alias("users"))
        .transform(
            attach, devices.select("device_id", "device_type").distinct(), ["device_id"]
        )
        .select("device_id", "device_type", "page", "users")
    )


def concat_user_pages(pages: DataFrame) -> DataFrame:
    """Concatenate each device's pages, for consumers that need the full user list in one row.

    Sorting only compares page numbers, so the users are not re-sorted.
    """
    users = F.flatten(F.sort_array(F.collect_list(F.struct("page", "users")))["users"])
    return pages.groupBy("device_id", "device_type").agg(users.alias("users"))


def stage_usage(warehouse: Warehouse, web_events: DataFrame, day: date) -> DataFrame:
    """Write ``aggregate_usage`` over all events to the staging partition for run date ``day``."""
    return warehouse.load_partition(STAGED_USAGE, str(day), aggregate_usage(web_events))


def load_usage_rollups(warehouse: Warehouse, devices: DataFrame, day: date) -> None:
    """Overwrite both rollups from one run's staging partition, without rescanning the events."""
    staged_usage = warehouse.read_partition(STAGED_USAGE, str(day))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(
            USER_ROLLUP, aggregate_devices_per_user(staged_usage)
        ),
        lambda: warehouse.overwrite(
            DEVICE_PAGES, paginate_users_per_device(staged_usage, devices)
        ),
    )


def user_device_activity(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 1)
) -> DataFrame:
    """Return the staged event counts and visited hosts per user and device."""
    return stage_usage(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "web_events"), day
    )


def user_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit counts and device list for each user."""
    return aggregate_devices_per_user(user_device_activity(spark, data_dir))


def device_user_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100_000
) -> DataFrame:
    """Return all users of each known device, in pages of at most ``page_size``."""
    devices = read_raw(spark, data_dir, "devices")
    return paginate_users_per_device(
        user_device_activity(spark, data_dir), devices, page_size
    )


def device_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users of each known device as a single array."""
    return concat_user_pages(device_user_pages(spark, data_dir))
