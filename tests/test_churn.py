"""Tests for the churn model, evaluated on a holdout week."""

from datetime import date, datetime
from statistics import fmean

import pytest

from tallyhouse.plans import churn
from tallyhouse.plans.activity import seed_user_datelists
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_sorted_rows, run_duckdb

DAY = date(2023, 3, 24)
OUTCOMES_SQL = """
SELECT user_id, count(DISTINCT age) FILTER (age BETWEEN 0 AND 31) AS l32,
    count(*) FILTER (age BETWEEN -7 AND -1) = 0 AS churned
FROM (SELECT user_id, DATE '2023-03-24' - event_time::DATE AS age FROM web_events)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING l32 > 0
"""


def area_under_curve(scores, labels) -> float:
    churned_scores = [
        score for score, churned in zip(scores, labels, strict=True) if churned
    ]
    retained_scores = [
        score for score, churned in zip(scores, labels, strict=True) if not churned
    ]
    return fmean(
        (a > b) + (a == b) / 2 for a in churned_scores for b in retained_scores
    )


def train(events):
    warehouse = Warehouse.scratch(events.sparkSession)
    seed_user_datelists(warehouse, events, DAY + churn.HORIZON)
    return warehouse, collect_sorted_rows(churn.train_churn_model(warehouse, DAY))


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return train(read_raw(spark, data_dir, "web_events"))


def test_model_outperforms_active_days_baseline_and_records_metrics(trained, data_dir):
    warehouse, scores = trained
    users, active_days, churned = zip(
        *collect_sorted_rows(run_duckdb(OUTCOMES_SQL, data_dir)), strict=True
    )
    assert [row[:2] for row in scores] == list(zip(users, active_days, strict=True))
    probabilities = [row[2] for row in scores]
    model_auc = area_under_curve(probabilities, churned)
    baseline_auc = area_under_curve([-days for days in active_days], churned)
    assert model_auc > baseline_auc
    assert abs(fmean(probabilities) - fmean(churned)) < 0.1
    common_values = (fmean(probabilities), fmean(churned), DAY)
    assert_rows(
        warehouse.read(churn.MODEL_QUALITY),
        [
            ("model", len(users), model_auc, *common_values),
            ("lowest_l32", len(users), baseline_auc, *common_values),
        ],
    )


def test_future_events_do_not_leak_into_scores(spark, trained, data_dir):
    _, scores = train(
        read_raw(spark, data_dir, "web_events").filter("event_time < '2023-03-25'")
    )
    assert scores == trained[1]


def test_saved_model_reproduces_scores(spark, trained, data_dir):
    warehouse, scores = trained
    seed_user_datelists(warehouse, read_raw(spark, data_dir, "web_events"), DAY)
    assert_rows(churn.score_churn(warehouse, DAY, DAY), scores)


def test_churn_probability_is_half_without_history(frame):
    events = frame(
        "user_id bigint, event_time timestamp_ntz", [(1, datetime(2023, 3, 24))]
    )
    assert train(events)[1] == [(1, 1, pytest.approx(0.5))]
