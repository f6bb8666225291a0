"""Churn prediction: model training, persistence, scoring and evaluation.

A user has churned if they have no events in the seven days after the scoring date. The model uses
only the stored date lists, and is evaluated against a baseline that ranks users by active days.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import churn
from tallyhouse.plans.activity import USER_DATES, USERS_CUMULATED, seed_user_datelists
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

HORIZON = timedelta(days=churn.HORIZON_DAYS)
SCORE_COLUMNS = ("user_id", "l32", "churn_probability")

MODEL_QUALITY = Table(
    "churn_model_quality",
    """ranking string, num_users bigint, auc double, predicted_churn_share double,
    actual_churn_share double, trained_on date""",
    partition_by=("trained_on",),
)


def predict_churn(
    model: LogisticRegressionModel, datelists: DataFrame, day: date
) -> DataFrame:
    """Return activity profiles and churn probabilities for users active in the 32 days to ``day``."""
    return churn.score(
        model, churn.build_activity_profiles(datelists, USER_DATES.dates, [day])
    )


def _model_path(warehouse: Warehouse, trained_on: date) -> str:
    return (warehouse.root / "churn_models" / str(trained_on)).path


def train_churn_model(warehouse: Warehouse, day: date) -> DataFrame:
    """Fit and save a model as of ``day``, evaluate it on the next week, and return its scores.

    Reads the date list snapshot from one week after ``day``. That week is the holdout period: it
    is excluded from training and scoring, and only affects the stored evaluation metrics.
    """
    eval_datelists = warehouse.read_partition(USERS_CUMULATED, day + HORIZON)
    train_datelists = USER_DATES.rewind(eval_datelists, day)
    model = churn.train(train_datelists, USER_DATES.dates, day)
    metrics = churn.evaluate_predictions(predict_churn(model, eval_datelists, day))
    stored_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.load_partition(MODEL_QUALITY, day, metrics),
        lambda: model.write().overwrite().save(_model_path(warehouse, day)),
    )
    for row in stored_metrics.collect():
        log.info("Churn in the following week: %s", row.asDict())
    return predict_churn(model, train_datelists, day).select(*SCORE_COLUMNS)


def score_churn(warehouse: Warehouse, trained_on: date, day: date) -> DataFrame:
    """Score the date list snapshot for ``day`` with the model trained as of ``trained_on``."""
    model = LogisticRegressionModel.load(_model_path(warehouse, trained_on))
    datelists = warehouse.read_partition(USERS_CUMULATED, day)
    return predict_churn(model, datelists, day).select(*SCORE_COLUMNS)


def user_churn_prediction(
    spark: SparkSession, data_dir: str, day: date = date(2023, 3, 24)
) -> DataFrame:
    """Return each recently active user's probability of churning in the week after ``day``."""
    warehouse = Warehouse.scratch(spark)
    seed_user_datelists(
        warehouse, read_raw(spark, data_dir, "web_events"), day + HORIZON
    )
    return train_churn_model(warehouse, day)
