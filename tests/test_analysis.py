"""Tests for funnels, trends, sessions, rollups, experiments and geolocation."""

import hashlib
import json
import random
from datetime import UTC, date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.statistics import two_proportion_z, welch_t
from tallyhouse.operators.experiments import Experiment, compare_variants
from tallyhouse.operators.funnels import compute_same_day_conversion
from tallyhouse.operators.geolocation import (
    index_ranges,
    geolocate,
    register_sql_functions,
)
from tallyhouse.operators.ranking import order_desc_nulls_last, top_k_per_key
from tallyhouse.operators.rollups import aggregate_grouping_sets
from tallyhouse.operators.sessions import sessionize
from tallyhouse.operators.trends import DailySeries
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import SCHEMAS
from tests.support import assert_rows


@pytest.mark.parametrize(("include_exits", "visits"), [(False, 3), (True, 4)])
def test_conversion_requires_later_goal_on_same_day(frame, include_exits, visits):
    steps = [
        (1, "/a"),
        (1, "/a"),
        (2, "/goal"),
        (2, "/a"),
        (3, "/a"),
        (4, "/a"),
        (25, "/goal"),
    ]
    rows = [
        (1, datetime(2023, 1, 1) + timedelta(hours=hour), url) for hour, url in steps
    ]
    events = frame("user bigint, time timestamp_ntz, url string", rows)
    conversions = compute_same_day_conversion(
        events, "user", "time", "url", "/goal", include_exits=include_exits
    )
    assert_rows(conversions.filter("url = '/a'"), [("/a", visits, 1 / visits)])


def test_row_windows_skip_missing_days_and_range_windows_count_them(frame):
    series = DailySeries(("key",), "day", "hits")
    daily = frame(
        "key int, day date, hits int", [(None, date(2023, 1, d), d) for d in (1, 2, 9)]
    )
    sums = daily.select("hits", series.rows_back(2, 1), series.days_back(2, 1))
    assert_rows(sums, [(1, None, 0), (2, 1, 1), (9, 3, 0)])


def test_gap_equal_to_timeout_continues_session(frame):
    def make_timestamp(seconds: float) -> datetime:
        return datetime(2023, 3, 12, 5, 25, tzinfo=UTC) + timedelta(seconds=seconds)

    events = frame(
        "key int, time timestamp",
        [(None, make_timestamp(s)) for s in (0, 0, 300, 600.001)],
    )
    assert_rows(
        sessionize(events, ["key"], "time", timedelta(minutes=5)),
        [
            (None, make_timestamp(0), make_timestamp(600), 3),
            (None, make_timestamp(600.001), make_timestamp(900.001), 1),
        ],
    )


def test_grouping_levels_distinguish_rolled_up_columns_from_nulls(frame):
    df = frame("a int, b int", [(None, None), (None, 1)])
    totals = aggregate_grouping_sets(
        df, {"both": ("a", "b"), "b": ("b",), "all": ()}, F.count("*")
    )
    assert_rows(
        totals,
        [
            *((level, None, b, 1) for level in ("both", "b") for b in (None, 1)),
            ("all", None, None, 2),
        ],
    )


def test_top_k_returns_ranked_rows_per_key(frame):
    scores = frame("board int, score int", [(1, 5), (1, None), (1, 9), (None, 2)])
    top = top_k_per_key(scores, ["board"], order_desc_nulls_last("score"), 2)
    assert_rows(top, [(1, 9, 1), (1, 5, 2), (None, 2, 1)])


def test_assigns_variants_and_parameters_by_traffic_share(frame):
    experiment = Experiment(
        "trial", {"a": 0.1, "b": 0.2, "c": 0.7}, {"b": {"size": 2}}, {"size": 1}
    )

    def build_expected_row(unit: int):
        bucket = int(hashlib.md5(f"trial:{unit}".encode()).hexdigest()[:8], 16) % 10_000
        variant = "a" if bucket < 1000 else "b" if bucket < 3000 else "c"
        return unit, "trial", bucket, variant, 2 if variant == "b" else 1

    units = range(-100, 100)
    assignments = experiment.assign(
        frame("unit bigint", [(unit,) for unit in units]), "unit"
    )
    assert_rows(assignments, map(build_expected_row, units))


def test_rejects_invalid_experiment_config():
    with pytest.raises(ValueError, match="add up to 1"):
        Experiment("trial", {"a": 0.5, "b": 0.4})
    with pytest.raises(ValueError, match="a default"):
        Experiment("trial", {"a": 1}, {"a": {"size": 2}})


@pytest.mark.parametrize(
    ("units", "summary"),
    [
        ([], (0, 0, None, None)),
        ([("test", 1), ("test", 0)], (0, 2, None, 0.5)),
        ([("control", 0), ("control", 0), ("test", 0), ("test", 0)], (2, 2, 0.0, 0.0)),
    ],
)
def test_undefined_statistics_are_null(frame, units, summary):
    df = frame("variant string, mean int", units).withColumn("rate", F.col("mean"))
    result = compare_variants(df, {"mean": welch_t, "rate": two_proportion_z})
    assert_rows(result, [(metric, *summary, None, None) for metric in ("mean", "rate")])


def test_geolocation_uses_matching_range_with_highest_start_in_dataframes_and_sql(
    frame,
):
    rng = random.Random(5)
    ranges = {-7: 2**23, 2**32 - 5000: 2**40, 50: 10}
    ranges |= {s: s + 2 ** rng.randrange(23) for s in rng.sample(range(2**24), 60)}
    boundaries = {
        n + offset for bounds in ranges.items() for n in bounds for offset in (-1, 0, 1)
    }
    ip_numbers = [n for n in {*boundaries, 0, 2**32 - 1} if 0 <= n < 2**32]

    def lookup_geodata(ip_number: int) -> str:
        starts = [start for start, end in ranges.items() if start <= ip_number <= end]
        location = (
            {"country": str(max(starts)), "state": "", "city": 'a"é'} if starts else {}
        )
        return json.dumps(location, ensure_ascii=False, separators=(",", ":"))

    range_rows = [
        (start, end, str(start), None, 'a"é') for start, end in ranges.items()
    ]
    index = checkpoint(index_ranges(frame(SCHEMAS["ip_ranges"], range_rows)))
    expected = [
        (None, "{}"),
        *((str(IPv4Address(n)), lookup_geodata(n)) for n in ip_numbers),
    ]
    addresses = frame("ip string", [(ip,) for ip, _ in expected])
    assert_rows(geolocate(addresses, index, "ip", "ip"), expected)
    register_sql_functions(index, "whereabouts")
    assert_rows(addresses.selectExpr("ip", "whereabouts(ip)"), expected)
