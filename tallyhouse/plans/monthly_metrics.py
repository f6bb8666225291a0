"""Reduced fact tables: one row per user or host and month, with daily metrics stored as arrays.

Long-range analysis reads one row per month instead of every event. Each array starts on the first
of the month, and all arrays for a month have the same length, so an index always maps to the same
day.

Every event with a non-null key and event time counts as a hit, including duplicates.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import event_day
from tallyhouse.operators.metric_arrays import (
    MonthlyArrays,
    compute_daily_totals,
    first_non_null_date,
    profile_array_lengths,
    find_misaligned_months,
    sum_days,
)
from tallyhouse.plans.activity import LATEST_DAY, ONE_DAY
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SITE_HITS = "site_hits"
FIRST_DAYS = {
    "num_hits_first_day": 1,
    "num_hits_second_day": 2,
    "num_hits_third_day": 3,
}
# 2**15 HyperLogLog registers give a 0.6% standard error and use at most 32 KB.
SKETCH_BITS = 15

USER_METRIC = MonthlyArrays(("user_id",), ("metric_array",))
USER_HITS = MonthlyArrays(("user_id",), ("hit_array",), fill=None)
HOST_TRAFFIC = MonthlyArrays(("host",), ("hit_array", "unique_visitors"))

ARRAY_METRICS = Table(
    "array_metrics",
    "user_id bigint, month_start date, metric_name string, metric_array array<double>",
    partition_by=("metric_name", "month_start"),
    personal=True,
)
MONTHLY_HITS = Table(
    "monthly_user_site_hits",
    """user_id bigint, hit_array array<bigint>, month_start date, first_found_date date,
    date_partition date""",
    partition_by=("date_partition",),
    bucket_by=USER_HITS.keys,
    personal=True,
)
MONTHLY_HITS_SUMMARY = Table(
    "monthly_user_site_hits_agg",
    """ds date, month_start date,
    num_hits_first_day bigint, num_hits_second_day bigint, num_hits_third_day bigint""",
)
HOST_ACTIVITY = Table(
    "host_activity_reduced",
    "month_start date, host string, hit_array array<bigint>, unique_visitors array<bigint>",
    partition_by=("month_start",),
    versioned=True,
)
VISITOR_SKETCHES = Table(
    "host_visitor_sketches",
    "host string, date date, num_hits bigint, visitors binary, month_start date",
    partition_by=("month_start",),
    versioned=True,
)


def _group_by_key_and_day(web_events: DataFrame, key: str) -> GroupedData:
    valid_events = web_events.filter(all_not_null(key, "event_time"))
    return valid_events.groupBy(key, event_day(web_events).alias("date"))


def _count_daily_user_hits(web_events: DataFrame, shape: MonthlyArrays) -> DataFrame:
    (array_column,) = shape.arrays
    return _group_by_key_and_day(web_events, "user_id").agg(
        F.count("*").alias(array_column)
    )


def _aggregate_daily_host_traffic(web_events: DataFrame) -> DataFrame:
    return _group_by_key_and_day(web_events, "host").agg(
        F.count("*").alias("hit_array"),
        F.count_distinct("user_id").alias("unique_visitors"),
    )


def _upsert_day(
    shape: MonthlyArrays, month: DataFrame, daily: DataFrame, day: date
) -> DataFrame:
    """Upsert one day into a month's arrays, preserving any later days already stored."""
    lengths = F.array(*map(F.array_size, shape.arrays))
    min_len, max_len = month.agg(
        F.zeroifnull(F.min(F.array_min(lengths))),
        F.zeroifnull(F.max(F.array_max(lengths))),
    ).first()
    if min_len < max_len:
        log.warning(
            "Arrays of %d to %d days were stored; all now get as many", min_len, max_len
        )
    if (missing_days := day.day - 1 - max_len) > 0:
        log.warning(
            "The %d days before %s are not stored, and show as 0", missing_days, day
        )
    return shape.step(month, daily, day, max_len)


def backfill_array_metrics(
    warehouse: Warehouse, web_events: DataFrame, through: date
) -> DataFrame:
    """Backfill daily user hits for all months up to ``through``. Other metrics are unchanged."""
    arrays = USER_METRIC.backfill(
        _count_daily_user_hits(web_events, USER_METRIC), through
    )
    warehouse.overwrite_partitions(ARRAY_METRICS, _with_site_hits_metric_name(arrays))
    return warehouse.read(ARRAY_METRICS)


def upsert_array_metrics(
    warehouse: Warehouse, web_events: DataFrame, day: date
) -> DataFrame:
    """Upsert one day's hits into the monthly arrays, inserting users who are new that month."""
    daily_hits = _count_daily_user_hits(web_events, USER_METRIC)
    warehouse.rewrite_partitions(
        ARRAY_METRICS,
        [(SITE_HITS, day.replace(day=1))],
        lambda month: _with_site_hits_metric_name(
            _upsert_day(USER_METRIC, month, daily_hits, day)
        ),
    )
    return warehouse.read(ARRAY_METRICS)


def _with_site_hits_metric_name(arrays: DataFrame) -> DataFrame:
    return arrays.withColumn("metric_name", F.lit(SITE_HITS))


def check_array_lengths(warehouse: Warehouse) -> DataFrame:
    """Count stored metric arrays by month and length, and warn if lengths differ within a month."""
    profile = checkpoint(
        profile_array_lengths(warehouse.read(ARRAY_METRICS), "metric_array")
    )
    for month in find_misaligned_months(profile).collect():
        log.warning(
            "The arrays of %s have the lengths %s", month.month_start, month.lengths
        )
    return profile


def seed_monthly_hits(
    warehouse: Warehouse, web_events: DataFrame, day: date
) -> DataFrame:
    """Seed the month-to-date hits snapshot for ``day`` from the month's events."""
    daily_hits = _count_daily_user_hits(web_events, USER_HITS).filter(
        F.col("date") >= day.replace(day=1)
    )
    arrays = USER_HITS.backfill(daily_hits, day)
    return warehouse.seed(MONTHLY_HITS, day, _with_first_found_date(arrays))


def update_monthly_hits(
    warehouse: Warehouse, web_events: DataFrame, day: date
) -> DataFrame:
    """Write a day's month-to-date hits from the previous day's snapshot and that day's events."""

    def build_snapshot(previous: DataFrame) -> DataFrame:
        return _with_first_found_date(
            USER_HITS.step(previous, _count_daily_user_hits(web_events, USER_HITS), day)
        )

    if day.day == 1:
        initial_snapshot = build_snapshot(MONTHLY_HITS.no_rows(warehouse.spark))
        return warehouse.load_partition(MONTHLY_HITS, day, initial_snapshot)
    return warehouse.advance(MONTHLY_HITS, day, build_snapshot)


def _with_first_found_date(arrays: DataFrame) -> DataFrame:
    return arrays.withColumn("first_found_date", first_non_null_date("hit_array"))


def summarise_monthly_hits(
    warehouse: Warehouse, day: date, keep_nulls: bool = False
) -> DataFrame:
    """Overwrite the summary with hit totals for days 1-3 of the month, from a day's snapshot.

    If ``keep_nulls`` is set, a day with no value in any array yields null instead of 0.
    """
    snapshot = warehouse.read_partition(MONTHLY_HITS, day)
    sums = sum_days(
        snapshot, ["month_start"], "hit_array", FIRST_DAYS, None if keep_nulls else 0
    )
    return warehouse.overwrite(MONTHLY_HITS_SUMMARY, sums.withColumn("ds", F.lit(day)))


def backfill_host_activity(
    warehouse: Warehouse, web_events: DataFrame, through: date
) -> DataFrame:
    """Backfill daily hits and distinct visitors per host for all months up to ``through``."""
    arrays = HOST_TRAFFIC.backfill(_aggregate_daily_host_traffic(web_events), through)
    return warehouse.overwrite(HOST_ACTIVITY, arrays)


def upsert_host_activity(
    warehouse: Warehouse, web_events: DataFrame, day: date
) -> DataFrame:
    """Upsert one day's hits and visitors, inserting hosts that are new that month."""
    upsert_day = partial(
        _upsert_day,
        HOST_TRAFFIC,
        daily=_aggregate_daily_host_traffic(web_events),
        day=day,
    )
    warehouse.rewrite_partitions(HOST_ACTIVITY, [(day.replace(day=1),)], upsert_day)
    return warehouse.read(HOST_ACTIVITY)


def load_visitor_sketches(
    warehouse: Warehouse, web_events: DataFrame, day: date | None = None
) -> None:
    """Write daily hits and a HyperLogLog visitor sketch per host, for one day or all days."""
    sketches = (
        _group_by_key_and_day(web_events, "host")
        .agg(
            F.count("*").alias("num_hits"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"),
        )
        .withColumn("month_start", F.trunc("date", "month"))
    )
    if day is None:
        warehouse.overwrite_partitions(VISITOR_SKETCHES, sketches)
        return
    is_target_day = F.col("date") == day
    warehouse.rewrite_partitions(
        VISITOR_SKETCHES,
        [(day.replace(day=1),)],
        lambda month: month.filter(~is_target_day).unionByName(
            sketches.filter(is_target_day)
        ),
    )


def estimate_monthly_visitors(warehouse: Warehouse) -> DataFrame:
    """Roll up daily sketches into hits and approximate distinct visitors per host and month."""
    visitors = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    grouped = warehouse.read(VISITOR_SKETCHES).groupBy("host", "month_start")
    return grouped.agg(
        F.sum("num_hits").alias("num_hits"), visitors.alias("approx_visitors")
    )


def _build_upserted_metrics_warehouse(
    spark: SparkSession, data_dir: str, day: date
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    backfill_array_metrics(warehouse, events, day - ONE_DAY)
    upsert_array_metrics(warehouse, events, day)
    return warehouse


def array_metrics_upsert(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 3)
) -> DataFrame:
    """Return each user's monthly arrays of daily hits after a daily upsert."""
    return _build_upserted_metrics_warehouse(spark, data_dir, day).read(ARRAY_METRICS)


def array_metrics_length_check(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Count metric arrays by month and length after a daily upsert."""
    return check_array_lengths(_build_upserted_metrics_warehouse(spark, data_dir, day))


def array_metrics_daily_totals(
    spark: SparkSession, data_dir: str, through: date = LATEST_DAY
) -> DataFrame:
    """Aggregate users' monthly arrays into one total per metric and date."""
    events = read_raw(spark, data_dir, "web_events")
    arrays = backfill_array_metrics(Warehouse.scratch(spark), events, through)
    totals = compute_daily_totals(arrays, ["metric_name"], "metric_array")
    return totals.withColumnRenamed("date", "adjusted_date")


def monthly_user_site_hits_step(
    spark: SparkSession, data_dir: str, day: date = date(2023, 3, 3)
) -> DataFrame:
    """Return each user's month-to-date hits as of a day, with nulls for inactive days."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    seed_monthly_hits(warehouse, events, day - ONE_DAY)
    return update_monthly_hits(warehouse, events, day)


def monthly_user_site_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summaries from two runs, one on the first and one on the third of a month."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    first_run_date = date(2023, 1, 1)
    second_run_date = date(2023, 3, 3)
    run_concurrently(
        spark,
        lambda: seed_monthly_hits(warehouse, events, first_run_date),
        lambda: seed_monthly_hits(warehouse, events, second_run_date),
    )
    # Checkpoint the first run's output because the second run overwrites the table.
    first_summary = checkpoint(summarise_monthly_hits(warehouse, first_run_date))
    return first_summary.unionByName(summarise_monthly_hits(warehouse, second_run_date))


def host_activity_reduced(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Return each host's monthly arrays of hits and distinct visitors after a daily upsert."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    backfill_host_activity(warehouse, events, day - ONE_DAY)
    return upsert_host_activity(warehouse, events, day)


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct visitors per host from sketches; daily counts are not additive."""
    warehouse = Warehouse.scratch(spark)
    load_visitor_sketches(warehouse, read_raw(spark, data_dir, "web_events"))
    return estimate_monthly_visitors(warehouse)
