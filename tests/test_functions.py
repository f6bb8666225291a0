"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.bits import as_digits, count_active_days, pack_dates
from tallyhouse.functions.json_text import parse_object
from tallyhouse.functions.numbers import clock_minutes, finite, nearest_int, safe_divide
from tallyhouse.functions.python_lookups import register_lookup
from tallyhouse.functions.text import label_by_substring, unicode_upper
from tallyhouse.functions.tiers import Tiers
from tallyhouse.functions.times import parse_utc_millis, floor_timestamp, utc_date


@pytest.fixture
def check(frame):
    """Return a helper asserting that a column expression maps each input to its expected output."""

    def assert_expression_results(expression, input_type: str, cases: dict):
        df = frame(f"value {input_type}", [(value,) for value in cases])
        (results,) = df.select(expression(F.col("value"))).toArrow().columns
        assert dict(zip(cases, results.to_pylist(), strict=True)) == cases

    return assert_expression_results


def test_tier_thresholds_are_exclusive(check):
    tiers = Tiers(above={"good": 15, "star": 20}, otherwise="bad")
    check(tiers.classify, "float", {20.5: "star", 20: "good", 15: "bad", None: "bad"})


@pytest.mark.parametrize(("offset", "packed"), [(0, 0xC1000000), (1, 0x82000000)])
def test_packs_latest_date_into_most_significant_bit(check, offset, packed):
    today = date(2023, 3, 31)
    dates = tuple(
        today - timedelta(days=days_ago) for days_ago in (-1, 0, 1, 7, 32, 64)
    )
    check(
        lambda c: pack_dates(c, F.lit(today), offset),
        "array<date>",
        {dates: packed, (): 0},
    )


def test_counts_active_days_within_bitmask_window(check):
    def count_per_window(bits):
        return F.array(
            count_active_days(bits, 32),
            count_active_days(bits, 7),
            count_active_days(bits, 7, skip=7),
        )

    check(
        count_per_window,
        "bigint",
        {0xC1000000: [3, 2, 1], 0xFFFFFFFF: [32, 7, 7], 1: [1, 0, 0]},
    )
    check(as_digits, "bigint", {1: "0" * 31 + "1", 2**31: "1" + "0" * 31})


def test_numeric_functions_handle_edge_cases(check):
    check(nearest_int, "float", {0.5: 0, 1.5: 2, -2.5: -2, 3e9: None, math.nan: None})
    check(finite, "double", {1.0: 1.0, math.nan: None, -math.inf: None})
    check(
        lambda divisor: safe_divide(F.lit(8), divisor),
        "float",
        {0: 8.0, 2: 4.0, None: None},
    )
    minutes = {"12:30": 12.5, "12": 12.0, "12.000000:30": 12.5}
    check(
        clock_minutes,
        "string",
        minutes | dict.fromkeys(["12:", "n/a", "", "12\n", None]),
    )


def test_labels_by_first_matching_substring(check):
    rules = [("t.c", "first"), ("chat", "second")]
    cases = {
        "hobbyist.chat": "first",
        "chat": "second",
        "txc": "txc",
        "": "",
        None: None,
    }
    check(lambda text: label_by_substring(text, rules), "string", cases)


def test_uppercase_follows_unicode_case_mapping(check):
    check(unicode_upper, "string", {"straße": "STRASSE", "éi": "ÉI", None: None})


def test_parses_only_valid_timestamps_in_exact_format(check):
    invalid_inputs = [
        "2023-02-30T00:00:00.000Z",
        "2023-03-30T12:00:35Z",
        "0000-01-01T00:00:00.000Z",
    ]
    valid_cases = {
        "2023-03-12T02:30:35.101Z": datetime(2023, 3, 12, 2, 30, 35, 101_000, UTC)
    }
    check(parse_utc_millis, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_pre_epoch_timestamps_are_floored_not_truncated(check):
    instant = datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)
    check(utc_date, "timestamp", {instant: date(1969, 12, 31)})
    window_start = datetime(1969, 12, 31, 23, 55, tzinfo=UTC)
    check(
        lambda ts: floor_timestamp(ts, timedelta(minutes=5)),
        "timestamp",
        {instant: window_start},
    )


def test_parse_object_requires_exactly_one_json_object(check):
    # These invalid inputs are synthetic test data.
    invalid_inputs = [
        *(
            '{"a": "x"} junk',
            '{"a": "x"}{}',
            '{"a": "x"},{}',
            '{"a": "x"}]',
            '{"a": "x"},{}] ',
        ),
        *(
            '[{"a": "x"}]',
            "{'a': 'x'}",
            '{"a": NaN}',
            '{"a": "x"',
            '"a"',
            "null",
            "",
            None,
        ),
        *('{"ip":"0.0.0.2"},{"_length":"34"}]', '{"a": "x"},{"_seal": "0"}]'),
    ]
    valid_cases = {
        ' {"a": "x", "b": {"a": 1}}\n': {"a": "x"},
        "{}": {"a": None},
        '{"a": 7}': {"a": "7"},
    }
    check(
        lambda text: parse_object(text, ["a"]),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_python_lookup_is_called_once_per_distinct_value(spark, frame):
    call_count = spark.sparkContext.accumulator(0)

    def get_length(text: str) -> int:
        call_count.add(1)
        return len(text)

    register_lookup(spark, "python_length", get_length, "int")
    words = frame("word string", [("hot",)] * 50 + [(None,), ("",)]).coalesce(1)
    result = spark.sql("SELECT python_length(word) FROM {words}", words=words).collect()
    assert [row[0] for row in result] == [3] * 50 + [None, 0]
    assert call_count.value == 2
