"""Compare sequence operators against plain Python, with rows spread across many partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import (
    compute_max_rolling_count,
    compute_longest_streak,
    with_global_row_number,
    with_preceding_max,
    with_preceding_sum,
)
from tallyhouse.session import setting
from tests.support import assert_rows

RNG = random.Random(7)
OUTCOMES = {
    "hot": RNG.choices([True, False, None], [20, 1, 1], k=400),
    "mixed": RNG.choices([True, False], k=90),
    "never": [False, None],
    "unbroken": [True] * 250,
    "valley": [True] * 5 + [False] + [True] * 300 + [False] + [True] * 5,
    None: [True],
}


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def outcomes(frame):
    rows = [
        (key, n, flag)
        for key, series in OUTCOMES.items()
        for n, flag in enumerate(series)
    ]
    return frame("key string, n int, met boolean", RNG.sample(rows, len(rows)))


def test_global_row_number_is_ordered_across_partitions(frame):
    values = [None, *RNG.sample(range(-500, 500), 300)]
    result = with_global_row_number(
        frame("value int", [(value,) for value in values]), ["value"]
    )
    assert result.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows(result, enumerate([None, *sorted(values[1:])], start=1))


def test_global_row_number_handles_empty_input(frame):
    assert with_global_row_number(frame("value int", []), ["value"]).isEmpty()


def test_preceding_max_spans_partitions(frame):
    values = [n + RNG.randint(-80, 80) for n in range(300)]
    result = with_preceding_max(
        frame("n int, value int", enumerate(values)), ["n"], "value", "peak"
    )
    assert_rows(
        result, zip(range(300), values, [None, *accumulate(values, max)], strict=False)
    )


@pytest.mark.parametrize(("length", "page_size"), [(10, 32), (90, 25)])
def test_max_rolling_count_spans_pages(outcomes, length, page_size):
    def expected_max(series):
        return max(
            series[start : start + length].count(True) for start in range(len(series))
        )

    assert_rows(
        compute_max_rolling_count(
            outcomes, "key", ["n"], F.col("met"), length, page_size
        ),
        [(key, len(series), expected_max(series)) for key, series in OUTCOMES.items()],
    )


def test_longest_streak_spans_partitions(outcomes):
    def expected_streak(series):
        return max((len(list(run)) for flag, run in groupby(series) if flag), default=0)

    assert_rows(
        compute_longest_streak(outcomes, "key", ["n"], F.col("met")),
        [
            (key, len(series), expected_streak(series))
            for key, series in OUTCOMES.items()
        ],
    )


def test_preceding_sum_resets_for_each_key(frame):
    rows = [
        (key, n, int(bool(x)))
        for key, series in OUTCOMES.items()
        for n, x in enumerate(series)
    ]
    df = frame("key string, n int, value int", rows).repartition(5)
    expected = [
        (*row, sum(v for k, n, v in rows if k == row[0] and n < row[1])) for row in rows
    ]
    assert_rows(
        with_preceding_sum(df, "key", ["n"], F.col("value"), "earlier"), expected
    )
