"""Growth accounting, retention and active-user counts.

The input ``activity`` has one row per entity and period in which it was active, as returned by
``active_days``. Only the functions that return a row per entity and period generate rows for
inactive periods; the reports use only the active rows, which are far fewer.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.lifecycle import (
    STATES,
    StateNames,
    period_state,
    trailing_state,
)
from tallyhouse.operators.calendars import (
    Period,
    forward_fill,
    fill_with_zeros,
    periods_between,
)

DAYS_PER_WEEK = 7


def with_growth_states(datelists: DataFrame, dates_col: str) -> DataFrame:
    """Add first and last active dates and daily and weekly states to date list snapshots."""
    first, last, second_last = (
        F.try_element_at(dates_col, F.lit(n)) for n in (1, -1, -2)
    )
    is_active = last == F.col("date")
    gap = F.datediff("date", F.when(is_active, second_last).otherwise(last))
    return datelists.withColumns(
        {
            "first_active_date": first,
            "last_active_date": last,
            "daily_active_state": period_state(is_active, gap),
            "weekly_active_state": trailing_state(is_active, gap, grace=DAYS_PER_WEEK),
        }
    )


def compute_state_changes(
    activity: DataFrame,
    key: str,
    period: str,
    through: Period,
    names: StateNames = STATES,
) -> DataFrame:
    """Return each entity's ``state`` for every period from its first activity to ``through``."""
    prev_period = F.lag(period).over(Window.partitionBy(key).orderBy(period))
    with_gaps = activity.withColumn("_gap", periods_between(prev_period, F.col(period)))
    is_active = F.col("is_active")
    gap = F.when(is_active, F.col("_gap")).otherwise(F.col("idle_periods"))
    state = period_state(is_active, gap, names).alias("state")
    return forward_fill(with_gaps, [key], period, through).select(key, period, state)


def compute_cohort_retention(activity: DataFrame, key: str, through: date) -> DataFrame:
    """Return cohort size and active users by first active date and days since that date."""
    first_date = F.min("date").over(Window.partitionBy(key))
    cohort_counts = (
        activity.filter(F.col("date") <= through)
        .withColumn("first_active_date", first_date)
        .groupBy("first_active_date", "date")
        .agg(F.count("*").alias("active_users"))
    )
    size = F.first("active_users").over(
        Window.partitionBy("first_active_date").orderBy("date")
    )
    curves = fill_with_zeros(
        cohort_counts, ["first_active_date"], "date", through=through
    ).select(
        "first_active_date",
        F.datediff("date", "first_active_date").alias("days_since_first_active"),
        size.alias("num_users"),
        "active_users",
    )
    return _with_pct_active(curves)


def compute_pooled_retention(cohorts: DataFrame) -> DataFrame:
    """Combine the cohorts from ``compute_cohort_retention`` into a single retention curve."""
    counts = (F.sum(name).alias(name) for name in ("num_users", "active_users"))
    return _with_pct_active(cohorts.groupBy("days_since_first_active").agg(*counts))


def compute_retention_from_states(states: DataFrame) -> DataFrame:
    """Compute the same curve as ``compute_pooled_retention`` from already stored daily states."""
    cohort_age = F.datediff("date", "first_active_date").alias(
        "days_since_first_active"
    )
    is_active = F.col("daily_active_state").isin(
        STATES.new, STATES.retained, STATES.resurrected
    )
    counts = (
        F.count("*").alias("num_users"),
        F.count_if(is_active).alias("active_users"),
    )
    return _with_pct_active(states.groupBy(cohort_age).agg(*counts))


def _with_pct_active(curve: DataFrame) -> DataFrame:
    return curve.withColumn("pct_active", F.col("active_users") / F.col("num_users"))


def compute_rolling_active_counts(
    activity: DataFrame, key: str, window_days: Mapping[str, int], through: date
) -> DataFrame:
    """Return exact active entity counts per date for each named trailing window.

    Each activity row counts only until the entity's next active day. An entity therefore
    contributes at most one row to any date, so sums can replace distinct counts.
    """
    next_date = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    max_offset = F.datediff(F.coalesce(next_date - 1, F.lit(through)), "date")
    day_offset = F.col("_age")
    counts = (
        activity.filter(F.col("date") <= through)
        .withColumn("_reach", F.least(max_offset, F.lit(max(window_days.values()) - 1)))
        .groupBy("date", "_reach")
        .count()
        .withColumn("_age", F.explode(F.sequence(F.lit(0), "_reach")))
        .groupBy(F.date_add("date", day_offset).alias("date"))
        .agg(
            *(
                F.sum(F.when(day_offset < days, F.col("count")).otherwise(0)).alias(
                    name
                )
                for name, days in window_days.items()
            )
        )
    )
    return fill_with_zeros(counts, [], "date", through=through)


def compute_growth_accounting(
    activity: DataFrame,
    key: str,
    period: str,
    *,
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    step: int = 1,
    through: date | None = None,
) -> DataFrame:
    """Count active, new, retained, resurrected and churned users per period.

    Periods are ``step`` days apart, and those with no activity are included. Each segment in
    ``by`` is computed independently, and the columns in ``sums`` are summed in the same pass.
    """
    prev_period = F.lag(period).over(Window.partitionBy(key, *by).orderBy(period))
    gap = F.col("_gap")
    totals = (
        activity.withColumn("_gap", periods_between(prev_period, F.col(period)))
        .groupBy(*by, period)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            F.count("*").alias("active_users"),
            F.count_if(gap.isNull()).alias("new_users"),
            F.count_if(gap == step).alias("retained_users"),
            F.count_if(gap > step).alias("resurrected_users"),
        )
    )
    prev_active = F.lag("active_users", default=0).over(
        Window.partitionBy(*by).orderBy(period)
    )
    return fill_with_zeros(totals, by, period, through=through, step=step).withColumns(
        {
            "churned_users": prev_active - F.col("retained_users"),
            "net_growth": F.col("active_users") - prev_active,
        }
    )
