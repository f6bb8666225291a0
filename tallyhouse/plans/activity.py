"""Activity tracking: daily date list snapshots and the activity bitmasks derived from them.

A date list allows any date range to be queried from one snapshot instead of the full event log.
The bitmask encodes the last 32 days in an integer, so checking "active this week" is a bitwise
operation.

A key is active on every date on which it has an event. Events with a null key or timestamp are
ignored, and duplicate events have no effect.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bits import (
    BITMAP_WIDTH,
    as_digits,
    count_active_days,
    pack_dates,
)
from tallyhouse.operators.datelists import DateList, aggregate_to_map
from tallyhouse.operators.joins import attach, split_by_bloom_filter, union_by_name
from tallyhouse.scratch import stage
from tallyhouse.sources.raw import read_raw, read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

ONE_DAY = timedelta(days=1)
# Report run dates: the last day of the event log, and the end of its last complete month.
LATEST_DAY = date(2023, 4, 5)
MONTH_END = date(2023, 3, 31)

USER_DATES = DateList(("user_id",), "dates_active")
HOST_DATES = DateList(("host",), "host_activity_datelist")
BROWSER_DATES = DateList(("user_id", "browser_type"), "device_activity_datelist")

USERS_CUMULATED = Table(
    "users_cumulated",
    "user_id bigint, dates_active array<date>, date date",
    partition_by=("date",),
    bucket_by=USER_DATES.keys,
    personal=True,
)
USERS_NEWEST_FIRST = replace(USERS_CUMULATED, name="users_cumulated_newest_first")
HOSTS_CUMULATED = Table(
    "hosts_cumulated",
    "host string, host_activity_datelist array<date>, date date",
    partition_by=("date",),
)
USER_DEVICES_CUMULATED = Table(
    "user_devices_cumulated",
    "user_id bigint, browser_type string, device_activity_datelist array<date>, date date",
    partition_by=("date",),
    bucket_by=BROWSER_DATES.keys,
    personal=True,
)
USER_DATELIST_INT = Table(
    "user_datelist_int",
    "user_id bigint, datelist_int bigint, datelist_bits string, date date",
    partition_by=("date",),
    personal=True,
)


def with_browsers(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Join events to devices, returning one row per event and distinct browser type."""
    return attach(
        web_events,
        devices.select("device_id", "browser_type").distinct(),
        ["device_id"],
    )


def encode_activity_bitmasks(datelists: DataFrame, spec: DateList) -> DataFrame:
    """Encode the last 32 days of each date list as a bitmask, as of its snapshot date."""
    bitmask = pack_dates(F.col(spec.dates), F.col("date"))
    return datelists.select(*spec.keys, bitmask.alias("datelist_int"), "date")


def compute_activity_flags(bitmasks: DataFrame) -> DataFrame:
    """Compute active day counts and daily, weekly and monthly flags from user activity bitmasks."""
    bits = F.col("datelist_int")
    return bitmasks.select(
        "user_id",
        count_active_days(bits, BITMAP_WIDTH).alias("l32"),
        count_active_days(bits, 7).alias("l7"),
        (count_active_days(bits, BITMAP_WIDTH) > 0).alias("monthly_active"),
        (count_active_days(bits, 7) > 0).alias("weekly_active"),
        (count_active_days(bits, 7, skip=7) > 0).alias("weekly_active_previous_week"),
        (count_active_days(bits, 1) > 0).alias("daily_active"),
    )


def _get_user_datelist_spec(newest_first: bool) -> tuple[Table, DateList]:
    """Return the table and spec for a sort order. Separate tables keep the orders from mixing."""
    table = USERS_NEWEST_FIRST if newest_first else USERS_CUMULATED
    return table, replace(USER_DATES, newest_first=newest_first)


def seed_user_datelists(
    warehouse: Warehouse, web_events: DataFrame, day: date, newest_first: bool = False
) -> DataFrame:
    """Load user date lists for ``day`` from the full event history."""
    table, spec = _get_user_datelist_spec(newest_first)
    return warehouse.seed(table, day, spec.snapshot(web_events, day))


def update_user_datelists(
    warehouse: Warehouse, web_events: DataFrame, day: date, newest_first: bool = False
) -> DataFrame:
    """Load user date lists for ``day`` by merging its events with the previous day's snapshot."""
    table, spec = _get_user_datelist_spec(newest_first)
    return warehouse.advance(table, day, partial(spec.step, events=web_events, day=day))


def restate_user_datelists(
    warehouse: Warehouse, web_events: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Merge late-arriving events into all stored snapshots from the earliest event date onward.

    ``web_events`` contains only the late events. Returns the corrected snapshots, where
    ``restatement`` marks each row as added, changed or unchanged. Only the affected users' rows
    are joined, and readers see all snapshots change atomically.
    """
    table, spec = _get_user_datelist_spec(newest_first)
    late_df = stage(
        warehouse.without_erased(spec.snapshot(web_events, date.max)).drop("date")
    )
    (first_day,) = late_df.agg(F.min(F.array_min(spec.dates))).first()
    stored_days = sorted(warehouse.complete_partitions(table))
    days = [day for day in stored_days if first_day and day >= first_day]
    restated = table.no_rows(warehouse.spark).withColumn("restatement", F.lit(""))
    if days:
        with warehouse.revising(table) as revision:
            restated, passthrough = spec.restate(
                revision.take((day,) for day in days), late_df, days
            )
            restated = stage(restated)
            revision.put_back(
                union_by_name(passthrough, warehouse.in_buckets(table, restated))
            )
    stored = warehouse.read(table).filter(F.col("date").isin(days))
    _, unchanged = split_by_bloom_filter(stored, late_df, spec.keys)
    labelled = union_by_name(
        restated, unchanged.withColumn("restatement", F.lit("unchanged"))
    )
    return labelled.select("user_id", "date", spec.dates, "restatement")


def seed_hosts(warehouse: Warehouse, web_events: DataFrame, day: date) -> DataFrame:
    """Load host date lists for ``day`` from the full event history."""
    return warehouse.seed(HOSTS_CUMULATED, day, HOST_DATES.snapshot(web_events, day))


def advance_hosts(warehouse: Warehouse, web_events: DataFrame, day: date) -> DataFrame:
    """Load host date lists for ``day`` by merging its events with the previous day's snapshot."""
    step = partial(HOST_DATES.step, events=web_events, day=day)
    return warehouse.advance(HOSTS_CUMULATED, day, step)


def seed_user_devices(
    warehouse: Warehouse, web_events: DataFrame, devices: DataFrame, day: date
) -> DataFrame:
    """Load date lists per user and browser for ``day`` from the full event history."""
    datelists = BROWSER_DATES.snapshot(with_browsers(web_events, devices), day)
    return warehouse.seed(USER_DEVICES_CUMULATED, day, datelists)


def update_user_devices(
    warehouse: Warehouse, web_events: DataFrame, devices: DataFrame, day: date
) -> DataFrame:
    """Load date lists per user and browser from a day's events and the previous day's snapshot."""
    step = partial(
        BROWSER_DATES.step, events=with_browsers(web_events, devices), day=day
    )
    return warehouse.advance(USER_DEVICES_CUMULATED, day, step)


def load_user_bitmasks(
    warehouse: Warehouse, day: date, datelists: DataFrame | None = None
) -> DataFrame:
    """Load user bitmasks for ``day`` from ``datelists``, defaulting to the stored snapshot."""
    if datelists is None:
        datelists = warehouse.read_partition(USERS_CUMULATED, day)
    bitmasks = encode_activity_bitmasks(datelists, USER_DATES)
    with_bit_strings = bitmasks.withColumn(
        "datelist_bits", as_digits(F.col("datelist_int"))
    )
    return warehouse.load_partition(USER_DATELIST_INT, day, with_bit_strings)


def users_cumulated_step(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Return each user's active dates through ``day``, built from the previous day's snapshot."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    seed_user_datelists(warehouse, events, day - ONE_DAY)
    return update_user_datelists(warehouse, events, day)


def hosts_cumulated(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Return each host's active dates through ``day``, built from the previous day's snapshot."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    seed_hosts(warehouse, events, day - ONE_DAY)
    return advance_hosts(warehouse, events, day)


def user_devices_cumulated(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Return active dates per user and browser, built from the previous day's snapshot."""
    warehouse = Warehouse.scratch(spark)
    events, devices = read_raw_tables(spark, data_dir, "web_events", "devices")
    seed_user_devices(warehouse, events, devices, day - ONE_DAY)
    return update_user_devices(warehouse, events, devices, day)


def user_datelist_int(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Return each user's last 32 days of activity as a stored bitmask and a binary string."""
    warehouse = Warehouse.scratch(spark)
    seed_user_datelists(warehouse, read_raw(spark, data_dir, "web_events"), day)
    return load_user_bitmasks(warehouse, day)


def user_device_datelist_int(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Return the last 32 days of activity per user and browser as a bitmask."""
    events, devices = read_raw_tables(spark, data_dir, "web_events", "devices")
    datelists = seed_user_devices(Warehouse.scratch(spark), events, devices, day)
    return encode_activity_bitmasks(datelists, BROWSER_DATES)


def user_browser_maps(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Return one row per user, with maps from browser to active dates and to activity bitmask."""
    events = with_browsers(*read_raw_tables(spark, data_dir, "web_events", "devices"))
    datelists = BROWSER_DATES.snapshot(events, day)
    masks = F.transform_values(
        BROWSER_DATES.dates, lambda _, dates: pack_dates(dates, F.lit(day))
    )
    maps = aggregate_to_map(
        datelists, ["user_id", "date"], "browser_type", BROWSER_DATES.dates
    )
    return maps.withColumn("datelist_int", masks)


def user_activity_flags(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Return each user's daily, weekly and monthly activity flags, derived from their bitmask."""
    datelists = USER_DATES.snapshot(read_raw(spark, data_dir, "web_events"), day)
    return compute_activity_flags(
        load_user_bitmasks(Warehouse.scratch(spark), day, datelists)
    )
