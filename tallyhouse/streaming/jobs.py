"""Streaming jobs for web traffic. Each ``start_*`` function starts or resumes its queries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.json_text import json_object
from tallyhouse.functions.times import parse_utc_millis, utc_date
from tallyhouse.operators.geolocation import geolocate
from tallyhouse.sources.messages import (
    parse_traffic_hits,
    parse_traffic_records,
    parse_payloads,
    get_malformed_messages,
)
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.run import StreamRun
from tallyhouse.streaming.sinks import Sink
from tallyhouse.streaming.topics import Topic
from tallyhouse.streaming.windowed import start_windows
from tallyhouse.streaming.windows import TIME, SessionWindows, TumblingWindows

WINDOW = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=5)
SESSION_KEYS = ("ip", "host")
# String fields in a republished record.
GEOLOCATED_FIELDS = ("ip", "event_timestamp", "referrer", "host", "url", "geodata")

PROCESSED_EVENTS = Table(
    "processed_events",
    """message_id bigint, ip string, event_timestamp timestamp, referrer string, host string,
    url string, geodata string, received_date date""",
    partition_by=("received_date",),
    sort_by=("host",),
    versioned=True,
)
REJECTED_MESSAGES = Table(
    "rejected_messages", SCHEMAS["traffic_messages"], versioned=True
)
HOST_HITS = Table(
    "processed_events_aggregated",
    "window_start timestamp, host string, num_hits bigint",
    versioned=True,
)
REFERRER_HITS = Table(
    "processed_events_aggregated_source",
    "window_start timestamp, host string, referrer string, num_hits bigint",
    versioned=True,
)
COUNTRY_HITS = Table(
    "processed_events_aggregated_country",
    "window_start timestamp, country string, num_hits bigint",
    versioned=True,
)
SESSIONS = Table(
    "sessions",
    "ip string, host string, session_start timestamp, session_end timestamp, num_events bigint",
    versioned=True,
)
TABLES = (
    PROCESSED_EVENTS,
    REJECTED_MESSAGES,
    HOST_HITS,
    REFERRER_HITS,
    COUNTRY_HITS,
    SESSIONS,
)


def geolocate_events(messages: DataFrame, ip_index: DataFrame | None) -> DataFrame:
    """Parse valid messages and add ``geodata``, which is ``{}`` if no IP index is given."""
    events_df = parse_traffic_records(messages, "ip", "referrer", "host", "url")
    events_df = events_df.withColumn("received_date", utc_date(F.col("received_at")))
    if ip_index is None:
        return events_df.withColumn("geodata", F.lit("{}"))
    return geolocate(events_df, ip_index, "ip", "message_id")


def parse_geolocated_records(records_df: DataFrame) -> DataFrame:
    """Parse the string fields of records written by ``start_republish`` and add ``country``."""
    country = F.get_json_object("geodata", "$.country")
    return parse_payloads(records_df, GEOLOCATED_FIELDS).withColumn("country", country)


def start_ingest(
    run: StreamRun, messages: DataFrame, ip_index: DataFrame | None, sink: Sink
) -> list[StreamingQuery]:
    """Append geolocated events to their table and malformed messages to a dead-letter table."""
    return [
        sink.append(run, PROCESSED_EVENTS, geolocate_events(messages, ip_index)),
        sink.append(run, REJECTED_MESSAGES, get_malformed_messages(messages)),
    ]


def start_republish(
    run: StreamRun, messages: DataFrame, ip_index: DataFrame, topic: Topic
) -> list[StreamingQuery]:
    """Publish geolocated events as JSON records for downstream consumers."""
    valid_timestamp_str = F.when(F.isnotnull("event_timestamp"), F.col("event_time"))
    records_df = (
        geolocate_events(messages, ip_index)
        .withColumn("event_timestamp", valid_timestamp_str)
        .select("message_id", json_object(*GEOLOCATED_FIELDS).alias("payload"))
    )
    return [topic.publish(run, "located_events", records_df)]


def start_hit_counts(
    run: StreamRun,
    messages: DataFrame,
    sink: Sink,
    tables: Sequence[Table] = (HOST_HITS, REFERRER_HITS),
) -> list[StreamingQuery]:
    """Append windowed hit counts by host to one table, and by host and referrer to another.

    Only hits with a non-null host are counted, so rows for a null host have a count of 0.
    """
    metrics = {
        "num_hits": F.when(F.isnotnull("host"), F.col("num_events")).otherwise(0)
    }
    queries = []
    for table in tables:
        keys = tuple(
            name for name in ("host", "referrer") if name in table.schema.names
        )
        hits_df = parse_traffic_hits(messages, *keys)
        queries.append(
            start_windows(
                run, hits_df, TumblingWindows(keys, WINDOW), sink, table, metrics
            )
        )
    return queries


def start_country_counts(
    run: StreamRun, records_df: DataFrame, sink: Sink
) -> list[StreamingQuery]:
    """Append windowed hit counts by country from the records written by ``start_republish``.

    Topics with at-least-once delivery give each record a ``key``, which is used to deduplicate.
    """
    windows = TumblingWindows(
        ("country",), WINDOW, "key" if "key" in records_df.columns else None
    )
    parsed_df = parse_geolocated_records(records_df).withColumn(
        TIME, parse_utc_millis(F.col("event_timestamp"))
    )
    hits_df = parsed_df.filter(F.isnotnull(TIME))
    metrics = {"num_hits": F.col("num_events")}
    return [start_windows(run, hits_df, windows, sink, COUNTRY_HITS, metrics)]


def start_sessions(
    run: StreamRun, messages: DataFrame, sink: Sink
) -> list[StreamingQuery]:
    """Sessionize hits by IP and host, appending each session after five minutes of inactivity."""
    hits_df = parse_traffic_hits(messages, *SESSION_KEYS)
    return [
        start_windows(
            run, hits_df, SessionWindows(SESSION_KEYS, SESSION_GAP), sink, SESSIONS
        )
    ]
