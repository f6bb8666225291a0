"""Batch reports on stored traffic messages: IP geolocation, late arrivals and sessions.

These reports include all late-arriving messages, so they serve as the baseline for the live
streaming jobs. A hit is a message with a parseable payload and a valid event time.
"""

import ipaddress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.python_lookups import register_lookup
from tallyhouse.functions.times import shift_timestamp, floor_timestamp
from tallyhouse.operators.geolocation import (
    index_ranges,
    register_sql_functions,
    with_location_fields,
)
from tallyhouse.operators.joins import attach, union_by_name
from tallyhouse.operators.sequences import with_preceding_max
from tallyhouse.operators.sessions import sessionize
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.messages import parse_traffic_hits, parse_payloads
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import SESSION_GAP, SESSION_KEYS, SESSIONS, WINDOW
from tallyhouse.streaming.run import LIVE_WATERMARK_DELAY

# A session is assigned to the first site whose name is a substring of its host.
SITES = ("brindlecamp", "quillforge")
OTHER_SITE = "other"
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

REBUILT_SESSIONS = replace(SESSIONS, name="sessions_rebuilt")


def build_batch_sessions(traffic_messages: DataFrame) -> DataFrame:
    """Sessionize all hits, including late arrivals."""
    hits = parse_traffic_hits(traffic_messages, *SESSION_KEYS)
    return sessionize(hits, SESSION_KEYS, "event_timestamp", SESSION_GAP)


def compute_events_per_session(
    sessions: DataFrame, keys: tuple[str, ...] = ("host",)
) -> DataFrame:
    """Compute session and event counts and their ratio by key, for streamed or rebuilt sessions."""
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("num_sessions"),
        F.sum("num_events").alias("num_events"),
        F.avg("num_events").alias("avg_events_per_session"),
    )


def compute_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Compute the ``QUANTILES`` of session duration (first hit to last hit) for each host.

    Quantiles are approximated with a mergeable sketch and have a rank error of at most 0.01%.
    """
    last_hit_time = shift_timestamp(F.col("session_end"), -SESSION_GAP)
    duration_ms = F.unix_millis(last_hit_time) - F.unix_millis("session_start")
    quantiles = F.percentile_approx(
        duration_ms, list(QUANTILES.values()), accuracy=10_000
    )
    return sessions.groupBy("host").agg(
        F.count("*").alias("num_sessions"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def audit_late_messages(
    traffic_messages: DataFrame, disorder: timedelta = LIVE_WATERMARK_DELAY
) -> DataFrame:
    """Report the hit count, late hit count and maximum arrival delay for each window.

    A hit is late if its window would already have closed under a watermark delay of ``disorder``.
    """
    delay_ms = F.unix_millis("received_at") - F.unix_millis("event_timestamp")
    # Checkpoint first: range partitioning reads the hits twice, and parsing is expensive.
    hits = checkpoint(
        parse_traffic_hits(traffic_messages).select(
            "message_id", "event_timestamp", delay_ms.alias("delay")
        )
    )
    window_start = floor_timestamp(F.col("event_timestamp"), WINDOW)
    window_close_time = shift_timestamp(window_start, WINDOW + disorder)
    return (
        with_preceding_max(hits, ["message_id"], "event_timestamp", "newest")
        .groupBy(window_start.alias("window_start"))
        .agg(
            F.count("*").alias("num_hits"),
            F.count_if(F.col("newest") >= window_close_time).alias("late_hits"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def rebuild_sessions(warehouse: Warehouse, traffic_messages: DataFrame) -> DataFrame:
    """Overwrite the rebuilt sessions table, including late hits that the streaming job dropped."""
    return warehouse.overwrite(REBUILT_SESSIONS, build_batch_sessions(traffic_messages))


def query_visitor_session_stats(
    warehouse: Warehouse, sites: tuple[str, ...] = SITES
) -> DataFrame:
    """Compute events per session by site and IP address from the streaming job's sessions table."""
    site_cases = (F.when(F.col("host").contains(name), name) for name in sites)
    sessions = warehouse.read(SESSIONS).withColumn(
        "site", F.coalesce(*site_cases, F.lit(OTHER_SITE))
    )
    site_averages = sessions.groupBy("site").agg(
        F.avg("num_events").alias("site_avg_events_per_session")
    )
    return attach(
        compute_events_per_session(sessions, ("site", "ip")), site_averages, ["site"]
    )


def ip_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each distinct IP address in the traffic using the ``locate_ip`` SQL function."""
    register_sql_functions(index_ranges(read_raw(spark, data_dir, "ip_ranges")))
    addresses = (
        parse_payloads(read_raw(spark, data_dir, "traffic_messages"), ["ip"])
        .filter(F.isnotnull("ip"))
        .groupBy("ip")
        .agg(F.count("*").alias("num_messages"))
        .selectExpr("*", "ipv4_number(ip) AS ip_number", "locate_ip(ip) AS geodata")
    )
    return with_location_fields(addresses).select(
        "ip", "num_messages", "ip_number", "country", "state", "city", "geodata"
    )


def with_lookup_outcome(addresses: DataFrame) -> DataFrame:
    """Add an ``outcome`` column to ``ip_geolocation`` rows: lookup success or the failure reason.

    IPv4 is validated with the same rule as the lookup. Only values containing a colon go to
    Python, whose parser handles the many IPv6 notations. Any embedded IPv4 address is then
    looked up as well.
    """
    register_lookup(
        addresses.sparkSession, "ipv4_in_ipv6", _extract_embedded_ipv4, "string"
    )
    trimmed_df = addresses.withColumn("bare", F.regexp_replace("ip", r"^\s+|\s+$", ""))
    has_colon = F.col("ip").contains(":")
    ipv4_df = trimmed_df.filter(~has_colon).selectExpr(
        "*",
        """CASE WHEN geodata <> '{}' THEN 'located'
            WHEN ipv4_number(bare) IS NOT NULL THEN 'unlisted_ipv4' END AS kind""",
    )
    parsed_df = trimmed_df.filter(has_colon).withColumn(
        "carried", F.expr("ipv4_in_ipv6(bare)")
    )
    ipv6_df = parsed_df.selectExpr(
        "*",
        """CASE WHEN locate_ip(carried) <> '{}' THEN 'locatable_as_ipv4'
            WHEN carried IS NOT NULL THEN 'unlisted_ipv6' END AS kind""",
    )
    format_error = F.when(F.isnull("kind"), "malformed").when(
        F.col("ip") != F.col("bare"), "padded"
    )
    return union_by_name(ipv4_df, ipv6_df).select(
        *addresses.columns, F.coalesce(format_error, "kind").alias("outcome")
    )


def _extract_embedded_ipv4(text: str) -> str | None:
    """Return the IPv4 address embedded in an IPv6 address, '' if absent, or None if not IPv6."""
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    _, teredo_client = address.teredo or (None, None)
    return str(address.ipv4_mapped or address.sixtofour or teredo_client or "")


def ip_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geolocation coverage as IP address and message counts per lookup outcome."""
    return (
        with_lookup_outcome(checkpoint(ip_geolocation(spark, data_dir)))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("num_addresses"),
            F.sum("num_messages").alias("num_messages"),
        )
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits in each window that arrive too late for the streaming aggregates."""
    return audit_late_messages(read_raw(spark, data_dir, "traffic_messages"))


def session_stats_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hosts by the average number of events per session."""
    messages = read_raw(spark, data_dir, "traffic_messages")
    return compute_events_per_session(
        rebuild_sessions(Warehouse.scratch(spark), messages)
    )


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail session durations per host, which an average would hide."""
    return compute_duration_quantiles(
        build_batch_sessions(read_raw(spark, data_dir, "traffic_messages"))
    )
