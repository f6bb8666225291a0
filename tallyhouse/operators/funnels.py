"""Funnel analysis: same-day conversion rates from each step to a goal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import attach


def compute_same_day_conversion(
    events: DataFrame,
    user_col: str,
    time_col: str,
    step_col: str,
    goal: str,
    *,
    include_exits: bool = False
) -> DataFrame:
    """Return ``num_visits`` per step and the fraction whose user reached ``goal`` later that day.

    A visit is a distinct user, time and step. Events at a user's last timestamp of the day are
    exits, which count as visits only if ``include_exits`` is set.

    Only the last event time and last goal time per user and day are needed to classify a visit,
    which avoids a pairwise self-join of the events.
    """
    event_time = F.col(time_col)
    dated_events = events.select(
        user_col, time_col, step_col, F.to_date(event_time).alias("_day")
    )
    visits = dated_events.filter(all_not_null(user_col, "_day")).distinct()
    is_goal = F.col(step_col) == goal
    user_days = visits.groupBy(user_col, "_day").agg(
        F.max(event_time).alias("_last_event"),
        # With only max aggregates, Spark would rescan the events instead of reusing the visits.
        F.when(F.count_if(is_goal) > 0, F.max(F.when(is_goal, event_time))).alias(
            "_last_goal"
        ),
    )
    visits = attach(visits, user_days, [user_col, "_day"])
    if not include_exits:
        visits = visits.filter(event_time < F.col("_last_event"))
    return visits.groupBy(step_col).agg(
        F.count("*").alias("num_visits"),
        (F.count_if(event_time < F.col("_last_goal")) / F.count("*")).alias(
            "conversion_rate"
        ),
    )
