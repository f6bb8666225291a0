"""Growth analytics: daily user lifecycle states, retention and active user counts.

Growth accounting breaks down changes in active users into acquisition, reactivation and churn.
From their first active day, a user is classified daily as New, Retained, Resurrected, Churned or
Stale. The daily state treats one inactive day as churn; the weekly state allows seven.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bits import BITMAP_WIDTH
from tallyhouse.operators.growth import (
    compute_cohort_retention,
    compute_pooled_retention,
    compute_retention_from_states,
    compute_rolling_active_counts,
    with_growth_states,
)
from tallyhouse.plans import activity
from tallyhouse.plans.activity import LATEST_DAY, MONTH_END, ONE_DAY, USER_DATES
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import SEEDED, MissingPartitionError, Table, Warehouse

log = logging.getLogger(__name__)

GROWTH = Table(
    "users_growth_accounting",
    """user_id string, first_active_date date, last_active_date date,
    daily_active_state string, weekly_active_state string, dates_active array<date>, date date""",
    partition_by=("date",),
    bucket_by=USER_DATES.keys,
    personal=True,
)
DAILY_MODELS = (activity.USERS_CUMULATED, activity.USER_DATELIST_INT, GROWTH)


def seed_growth(warehouse: Warehouse, web_events: DataFrame, day: date) -> DataFrame:
    """Seed one day's user lifecycle states from the full event history."""
    datelists = USER_DATES.snapshot(web_events, day)
    return warehouse.seed(GROWTH, day, with_growth_states(datelists, USER_DATES.dates))


def update_growth(warehouse: Warehouse, web_events: DataFrame, day: date) -> DataFrame:
    """Incrementally load a day's lifecycle states from its events and the previous partition."""
    events = web_events.withColumn("user_id", F.col("user_id").cast("string"))

    def build_partition(previous_df: DataFrame) -> DataFrame:
        return with_growth_states(
            USER_DATES.step(previous_df, events, day), USER_DATES.dates
        )

    return warehouse.advance(GROWTH, day, build_partition)


def backfill_growth(
    warehouse: Warehouse, web_events: DataFrame, through: date
) -> DataFrame:
    """Backfill user lifecycle states for every day up to ``through`` in a single run."""
    snapshot = stage(USER_DATES.snapshot(web_events, through))
    first_day = snapshot.agg(F.min(F.array_min(USER_DATES.dates))).first()[0] or through
    history = with_growth_states(USER_DATES.history(snapshot), USER_DATES.dates)
    warehouse.load_partitions(GROWTH, _date_range(first_day, through), history)
    return warehouse.read(GROWTH)


def query_retention(warehouse: Warehouse) -> DataFrame:
    """Compute the retention curve over the days stored in the growth accounting table."""
    return compute_retention_from_states(warehouse.read(GROWTH))


def seed_daily_models(warehouse: Warehouse, web_events: DataFrame, day: date) -> None:
    """Seed a day's date lists, activity bitmasks and lifecycle states from the full history."""
    activity.seed_user_datelists(warehouse, web_events, day)
    _derive_from_datelists(warehouse, day, SEEDED)


def catch_up(warehouse: Warehouse, web_events: DataFrame, through: date) -> list[date]:
    """Load the missing date lists, activity bitmasks and lifecycle states up to ``through``.

    Resumes after the latest partition that is complete in all three tables, so a day left
    partially written by an outage is reprocessed. Returns the days that were loaded.
    """
    complete_days = set.intersection(*map(warehouse.complete_partitions, DAILY_MODELS))
    if not complete_days:
        raise MissingPartitionError(
            "No day is complete in all daily models; seed them first"
        )
    missing_days = _date_range(max(complete_days) + ONE_DAY, through)
    for day in missing_days:
        log.info("Loading the daily models for %s", day)
        activity.update_user_datelists(warehouse, web_events, day)
        _derive_from_datelists(warehouse, day)
    return missing_days


def _derive_from_datelists(warehouse: Warehouse, day: date, note: str = "") -> None:
    """Load a day's bitmasks and lifecycle states, both row-level transforms of its date lists."""
    datelists = warehouse.read_partition(activity.USERS_CUMULATED, day)
    states = with_growth_states(datelists, USER_DATES.dates)
    run_concurrently(
        warehouse.spark,
        lambda: activity.load_user_bitmasks(warehouse, day),
        lambda: warehouse.load_partition(GROWTH, day, states, note),
    )


def _date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def growth_accounting_step(
    spark: SparkSession, data_dir: str, day: date = date(2023, 3, 10)
) -> DataFrame:
    """Compute each user's daily and weekly lifecycle states incrementally from the previous day."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    seed_growth(warehouse, events, day - ONE_DAY)
    return update_growth(warehouse, events, day)


def growth_accounting_backfill(
    spark: SparkSession, data_dir: str, through: date = LATEST_DAY
) -> DataFrame:
    """Return each user's lifecycle states for every day since their first activity."""
    events = read_raw(spark, data_dir, "web_events")
    return backfill_growth(Warehouse.scratch(spark), events, through).drop(
        USER_DATES.dates
    )


def daily_models_catch_up(
    spark: SparkSession, data_dir: str, through: date = MONTH_END, days_missed: int = 3
) -> DataFrame:
    """Return the rows a catch-up run adds when the daily models are ``days_missed`` days behind."""
    warehouse = Warehouse.scratch(spark)
    events = read_raw(spark, data_dir, "web_events")
    last_complete_day = through - timedelta(days=days_missed)
    seed_daily_models(warehouse, events, last_complete_day)
    catch_up(warehouse, events, through)
    datelists, bitmasks, states = (
        warehouse.read(table)
        .filter(F.col("date") > last_complete_day)
        .withColumn("user_id", F.col("user_id").cast("bigint"))
        for table in DAILY_MODELS
    )
    join_keys = ["user_id", "date"]
    num_dates = F.size(USER_DATES.dates).alias("num_active_dates")
    joined = (
        datelists.select(*join_keys, num_dates)
        .join(bitmasks, join_keys)
        .join(states, join_keys)
    )
    return joined.select(
        *join_keys, "num_active_dates", "datelist_int", "daily_active_state"
    )


def retention_by_cohort(
    spark: SparkSession, data_dir: str, through: date = LATEST_DAY
) -> DataFrame:
    """Compute a retention curve for each cohort of users with the same first active date."""
    active_days = USER_DATES.active_days(
        read_raw(spark, data_dir, "web_events"), through
    )
    return compute_cohort_retention(active_days, "user_id", through)


def retention_curve(
    spark: SparkSession, data_dir: str, through: date = LATEST_DAY
) -> DataFrame:
    """Compute day-N retention: the share of users active N days after their first activity."""
    return compute_pooled_retention(retention_by_cohort(spark, data_dir, through))


def active_users_daily(
    spark: SparkSession, data_dir: str, through: date = LATEST_DAY
) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for every day of the history."""
    active_days = USER_DATES.active_days(
        read_raw(spark, data_dir, "web_events"), through
    )
    window_days = {
        "daily_active": 1,
        "weekly_active": 7,
        "monthly_active": BITMAP_WIDTH,
    }
    return compute_rolling_active_counts(active_days, "user_id", window_days, through)
