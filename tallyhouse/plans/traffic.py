"""Web traffic analysis: the sign-up funnel, referrer channels, trends and the device dashboard.

The trends and the dashboard inner join to devices, so an event counts once per matching device row
and is dropped if its device is unknown. The other reports do not use the devices table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.text import label_by_substring
from tallyhouse.operators.calendars import fill_with_zeros
from tallyhouse.operators.funnels import compute_same_day_conversion
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import aggregate_grouping_sets
from tallyhouse.operators.trends import DailySeries
from tallyhouse.plans.activity import LATEST_DAY
from tallyhouse.sources.raw import read_raw, read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

ACCOUNT_CREATION_URL = "/api/v1/user"

# (referrer substring, channel) pairs. The first match wins.
CHANNEL_RULES = (
    ("worklynk", "Worklynk"),
    ("t.ch", "Chirp"),
    ("seekwell", "Seekwell"),
    ("wrkl", "Worklynk"),
    ("quillforge", "On Site"),
    ("brindlecamp", "On Site"),
)

DEVICE_COLUMNS = ("os_type", "device_type", "browser_type")
DEVICE_LEVELS = {
    "os_type__device_type__browser": DEVICE_COLUMNS,
    **{name: (name,) for name in DEVICE_COLUMNS},
}

PAGE_HITS = DailySeries(keys=("referrer", "url"), day="event_date", value="num_hits")

DEVICE_DASHBOARD = Table(
    "device_hits_dashboard",
    """aggregation_level string, os_type string, device_type string, browser_type string,
    number_of_hits bigint""",
)


def channel() -> Column:
    """Map the referrer to a traffic channel, falling back to the referrer if no rule matches."""
    return label_by_substring(F.col("referrer"), CHANNEL_RULES)


def count_daily_page_hits(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Count hits per channel, page and day. An event counts once per matching device row."""
    device_counts = devices.groupBy("device_id").agg(F.count("*").alias("listings"))
    return (
        attach(
            web_events.filter(all_not_null("referrer", "event_time")),
            device_counts,
            ["device_id"],
        )
        .groupBy(
            channel().alias("referrer"),
            "url",
            F.to_date("event_time").alias("event_date"),
        )
        .agg(F.sum("listings").alias("num_hits"))
    )


def load_device_dashboard(
    warehouse: Warehouse, web_events: DataFrame, devices: DataFrame
) -> DataFrame:
    """Overwrite the dashboard with hits by OS, device and browser, combined and individually.

    Events are pre-aggregated per device, so only those counts are joined and rolled up.
    """
    hits = web_events.groupBy("device_id").count().join(devices, "device_id")
    filled_hits = hits.fillna("unknown", DEVICE_COLUMNS)
    totals = aggregate_grouping_sets(
        filled_hits, DEVICE_LEVELS, F.sum("count").alias("number_of_hits")
    )
    warehouse.create(DEVICE_DASHBOARD, replace=True)
    return warehouse.overwrite(
        DEVICE_DASHBOARD, totals.fillna("(overall)", DEVICE_COLUMNS)
    )


def device_hits_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard of hits by browser, device and OS, sorted by hits descending."""
    inputs = read_raw_tables(spark, data_dir, "web_events", "devices")
    dashboard = load_device_dashboard(Warehouse.scratch(spark), *inputs)
    return dashboard.orderBy(F.desc("number_of_hits"), *DEVICE_COLUMNS)


def funnel_conversion(
    spark: SparkSession,
    data_dir: str,
    more_visits_than: int = 100,
    include_exits: bool = False,
) -> DataFrame:
    """Compute the same-day sign-up conversion rate for each high-traffic page."""
    events = read_raw(spark, data_dir, "web_events")
    pages = compute_same_day_conversion(
        events,
        "user_id",
        "event_time",
        "url",
        ACCOUNT_CREATION_URL,
        include_exits=include_exits,
    )
    return pages.filter(
        (F.col("num_visits") > more_visits_than) & (F.col("conversion_rate") > 0)
    )


def funnel_conversion_with_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sign-up conversion rate including exits (each user's last visit of the day)."""
    return funnel_conversion(spark, data_dir, include_exits=True)


def referrer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct visitors per traffic channel."""
    return (
        read_raw(spark, data_dir, "web_events")
        .groupBy(channel().alias("channel"))
        .agg(
            F.count("*").alias("num_hits"),
            F.count_distinct("user_id").alias("num_users"),
        )
    )


def traffic_trend(
    spark: SparkSession, data_dir: str, more_hits_than: int = 500
) -> DataFrame:
    """Return daily hits per channel and page, with rolling sums and monthly and overall shares.

    The weekly windows are row-based, so they count only days with hits, and the previous window
    overlaps the current one by one row. ``traffic_trend_calendar`` uses disjoint date ranges.
    """
    daily_hits = count_daily_page_hits(
        *read_raw_tables(spark, data_dir, "web_events", "devices")
    )
    return PAGE_HITS.larger_than(daily_hits, more_hits_than).withColumns(
        {
            "weekly_rolling_count": PAGE_HITS.rows_back(6, 0),
            "previous_weekly_rolling_count": PAGE_HITS.rows_back(13, 6),
            "rolling_cumulative_sum": PAGE_HITS.running_total(),
            "pct_of_month": F.col("num_hits") / PAGE_HITS.month_total(),
            "pct_of_total": F.col("num_hits") / PAGE_HITS.total(),
        }
    )


def traffic_trend_calendar(
    spark: SparkSession, data_dir: str, more_hits_than: int = 500
) -> DataFrame:
    """Compare hits in the trailing 7 calendar days with the previous 7, per channel and page."""
    daily_hits = count_daily_page_hits(
        *read_raw_tables(spark, data_dir, "web_events", "devices")
    )
    rolling_hits = PAGE_HITS.larger_than(daily_hits, more_hits_than).withColumns(
        {
            "week_hits": PAGE_HITS.days_back(6, 0),
            "previous_week_hits": PAGE_HITS.days_back(13, 7),
        }
    )
    return rolling_hits.withColumn(
        "week_ratio", safe_divide(F.col("week_hits"), F.col("previous_week_hits"))
    )


def host_calendar_hits(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2022, 12, 20),
    through: date = LATEST_DAY,
) -> DataFrame:
    """Count daily hits per host over a date range, zero-filling days without traffic."""
    in_date_range = F.to_date("event_time").between(since, through)
    # Map out-of-range events to the first day, uncounted, to keep hosts with no in-range events.
    day = F.when(in_date_range, F.to_date("event_time")).otherwise(since)
    hits = (
        read_raw(spark, data_dir, "web_events")
        .filter(F.isnotnull("host"))
        .groupBy("host", day.alias("date"))
        .agg(F.count_if(in_date_range).alias("num_hits"))
    )
    filled_hits = fill_with_zeros(hits, ["host"], "date", since=since, through=through)
    return filled_hits.withColumn("is_active", F.col("num_hits") > 0)
