"""Next-week churn prediction from activity date lists."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bits import BITMAP_WIDTH, count_active_days, pack_dates
from tallyhouse.scratch import checkpoint

HORIZON_DAYS = 7
PROFILE_COLUMNS = ("l32", "l7", "idle_days", "is_veteran")


def build_activity_profiles(
    datelists: DataFrame, dates_col: str, as_of_dates: list[date]
) -> DataFrame:
    """For each ``as_of`` date, build profiles of the users active in the 32 days ending on it.

    The ``PROFILE_COLUMNS`` features use no data after ``as_of``. The ``churned`` label is true
    if the user has no activity in the following week.
    """
    as_of, bits = F.col("as_of"), F.col("_bits")
    is_retained = F.exists(
        dates_col, lambda day: F.datediff(day, as_of).between(1, HORIZON_DAYS)
    )
    return (
        datelists.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("_bits", pack_dates(F.col(dates_col), as_of))
        .filter(bits > 0)
        .withColumns(
            {
                "l32": count_active_days(bits, BITMAP_WIDTH),
                "l7": count_active_days(bits, 7),
                "idle_days": BITMAP_WIDTH - F.length(F.bin(bits)),
                "is_veteran": F.datediff(as_of, F.array_min(dates_col)) >= BITMAP_WIDTH,
                "churned": ~is_retained,
            }
        )
        .drop("_bits")
    )


def _build_feature_vector() -> Column:
    frequency = F.log("l32")
    recency = F.log1p("idle_days")
    is_one_time_user = (F.col("l32") == 1) & ~F.col("is_veteran")
    one_time = is_one_time_user.cast("double")
    veteran = F.col("is_veteran").cast("double")
    return array_to_vector(
        F.array(
            frequency, F.log1p("l7"), recency, veteran, one_time, one_time * recency
        )
    ).alias("features")


def train(
    datelists: DataFrame, dates_col: str, as_of: date, num_weeks: int = 4
) -> LogisticRegressionModel:
    """Fit a logistic regression on churn labels from the ``num_weeks`` weeks ending by ``as_of``.

    There are at most 16,384 distinct profiles, so users are pre-aggregated by profile and label,
    and the optimiser iterates over weighted rows instead of users. One pseudo-observation per
    class acts as a prior, which keeps the fit defined when a class is missing from the history.
    """
    cutoff_dates = [
        as_of - timedelta(days=HORIZON_DAYS * week) for week in range(1, num_weeks + 1)
    ]
    observed = build_activity_profiles(datelists, dates_col, cutoff_dates).select(
        *PROFILE_COLUMNS, "churned"
    )
    prior = datelists.sparkSession.sql(
        "VALUES (1, 1, 0, false, false), (1, 1, 0, false, true)"
    )
    # A single sorted partition fixes the summation order, making the coefficients deterministic.
    training_df = (
        observed.union(prior)
        .groupBy(*observed.columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(*observed.columns)
        .select(
            _build_feature_vector(),
            F.col("churned").cast("double").alias("label"),
            "count",
        )
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        checkpoint(training_df)
    )


def score(model: LogisticRegressionModel, profiles: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to the output of ``build_activity_profiles``."""
    predictions = model.transform(profiles.select("*", _build_feature_vector()))
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(*profiles.columns, probability.alias("churn_probability"))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compare the ``churn_probability`` ranking against a fewest-active-days baseline.

    Returns one row per ``ranking`` with its ROC AUC and the predicted and actual churn rates.
    The window runs over distinct scores, so its size is bounded by the number of profiles.
    """
    rankings = F.create_map(
        F.lit("model"),
        "churn_probability",
        F.lit("lowest_l32"),
        -F.col("l32").cast("double"),
    )
    churned, retained = F.col("left"), F.col("stayed")
    retained_below = (
        F.sum(retained).over(Window.partitionBy("ranking").orderBy("score"))
        - retained / 2
    )
    num_users = F.sum(churned + retained)
    num_pairs = F.sum(churned).cast("double") * F.sum(retained)
    return (
        predictions.select("*", F.explode(rankings).alias("ranking", "score"))
        .groupBy("ranking", "score")
        .agg(
            F.count_if("churned").alias("left"),
            F.count_if(~F.col("churned")).alias("stayed"),
            F.sum("churn_probability").alias("expected"),
        )
        .withColumn("outranked", retained_below)
        .groupBy("ranking")
        .agg(
            num_users.alias("num_users"),
            F.try_divide(F.sum(churned * F.col("outranked")), num_pairs).alias("auc"),
            (F.sum("expected") / num_users).alias("predicted_churn_share"),
            (F.sum(churned) / num_users).alias("actual_churn_share"),
        )
    )
