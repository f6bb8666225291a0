"""The button color A/B test, and the weekly KPIs for the executive dashboard.

Variants are derived deterministically from the user ID, so assignments need not be stored. A user
is exposed on their first visit to the experiment page, and converts on a strictly later visit to
the goal page. Revenue is the sum of the finite purchase values in the ``events`` table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import finite
from tallyhouse.functions.statistics import two_proportion_z, welch_t
from tallyhouse.operators.experiments import Experiment, compare_variants
from tallyhouse.operators.growth import DAYS_PER_WEEK, compute_growth_accounting
from tallyhouse.plans.activity import LATEST_DAY, USER_DATES
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse

BUTTON_COLOR = Experiment(
    name="button_color_v3",
    shares={"control": 0.5, "test": 0.5},
    parameters={"test": {"button_color": "Red"}},
    defaults={"button_color": "blue"},
)
EXPOSURE_URL = "/tasks"
GOAL_URL = "/signup"

UNIT_REVENUE = Table(
    "experiment_unit_revenue",
    "user_id bigint, variant string, revenue double, experiment string",
    partition_by=("experiment",),
    personal=True,
)
WEEKLY_KPIS = Table(
    "kpi_summary",
    """week_start date, revenue double, num_events bigint, active_users bigint,
    events_per_user double, new_users bigint, resurrected_users bigint, churned_users bigint,
    net_growth bigint""",
)


def _revenue() -> Column:
    purchase_value = F.when(F.col("event_type") == "purchase", finite(F.col("value")))
    return F.zeroifnull(F.sum(purchase_value)).alias("revenue")


def _event_time_for_url(url: str) -> Column:
    return F.when(F.col("url") == url, F.col("event_time"))


def exposed_users(
    web_events: DataFrame, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Return each exposed user's ``variant`` and post-exposure ``signup`` and ``active_days``.

    Events are pre-aggregated per user and day before dates are collected, so no join is needed
    and even the most active user's array has at most one element per day.
    """
    exposed_at = F.col("exposed_at")
    users = (
        web_events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", F.to_date("event_time").alias("date"))
        .agg(
            F.min(_event_time_for_url(EXPOSURE_URL)).alias("seen"),
            F.max(_event_time_for_url(GOAL_URL)).alias("goal"),
        )
        .groupBy("user_id")
        .agg(
            F.min("seen").alias("exposed_at"),
            F.max("goal").alias("last_goal"),
            F.collect_list("date").alias("dates"),
        )
        .filter(exposed_at.isNotNull())
        .select(
            "user_id",
            F.coalesce(F.col("last_goal") > exposed_at, F.lit(False)).alias("signup"),
            F.size(F.filter("dates", lambda day: day > F.to_date(exposed_at))).alias(
                "active_days"
            ),
        )
    )
    return experiment.assign(users, "user_id")


def load_unit_revenue(
    warehouse: Warehouse, events: DataFrame, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Write each user's variant and revenue to the experiment's partition."""
    user_revenue = (
        events.filter(F.isnotnull("user_id")).groupBy("user_id").agg(_revenue())
    )
    assigned = experiment.assign(user_revenue, "user_id")
    return warehouse.load_partition(UNIT_REVENUE, experiment.name, assigned)


def load_weekly_kpis(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the table of weekly revenue, growth and engagement. Weeks start on Monday."""
    user_weeks = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", F.trunc(F.to_date("ts"), "week").alias("week_start"))
        .agg(_revenue(), F.count("*").alias("num_events"))
    )
    weekly_metrics = compute_growth_accounting(
        user_weeks,
        "user_id",
        "week_start",
        sums=["revenue", "num_events"],
        step=DAYS_PER_WEEK,
    )
    events_per_user = F.try_divide("num_events", "active_users")
    return warehouse.overwrite(
        WEEKLY_KPIS, weekly_metrics.withColumn("events_per_user", events_per_user)
    )


def _read_exposures_and_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "web_events").filter(
        F.col("url").isin(EXPOSURE_URL, GOAL_URL)
    )


def experiment_assignment(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Return each user's variant and its parameters, determined solely by the user ID."""
    users = (
        read_raw(spark, data_dir, "web_events")
        .select("user_id")
        .filter(F.isnotnull("user_id"))
    )
    return experiment.assign(users.distinct(), "user_id")


def experiment_conversion(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Return exposed and converted user counts and the sign-up conversion rate per variant."""
    users = exposed_users(_read_exposures_and_goals(spark, data_dir), experiment)
    return users.groupBy("variant").agg(
        F.count("*").alias("exposed_users"),
        F.count_if("signup").alias("converted_users"),
        (F.count_if("signup") / F.count("*")).alias("conversion_rate"),
    )


def experiment_sample_ratio(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Check exposed users for a sample ratio mismatch (SRM) against the planned variant split."""
    return experiment.sample_ratio(
        exposed_users(_read_exposures_and_goals(spark, data_dir), experiment)
    )


def experiment_lift(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Compare test and control on sign-up (leading metric) and post-exposure active days (lagging)."""
    users = exposed_users(read_raw(spark, data_dir, "web_events"), experiment)
    return compare_variants(users, {"signup": two_proportion_z, "active_days": welch_t})


def experiment_revenue_lift(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Compare test and control on revenue per user."""
    events = read_raw(spark, data_dir, "events")
    unit_revenue = load_unit_revenue(Warehouse.scratch(spark), events, experiment)
    return compare_variants(unit_revenue, {"revenue": welch_t})


def experiment_daily_growth(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = BUTTON_COLOR,
    through: date = LATEST_DAY,
) -> DataFrame:
    """Count new, retained, resurrected and churned users per variant and day."""
    active_days = USER_DATES.active_days(
        read_raw(spark, data_dir, "web_events"), through
    )
    assigned = experiment.assign(active_days, "user_id")
    daily_growth = compute_growth_accounting(
        assigned, "user_id", "date", by=["variant"], through=through
    )
    return daily_growth.drop("active_users")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly revenue, growth and engagement KPIs for the executive dashboard."""
    return load_weekly_kpis(
        Warehouse.scratch(spark), read_raw(spark, data_dir, "events")
    )
