"""Web-traffic messages: rows with a JSON ``payload``. Everything here also works on a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import parse_object
from tallyhouse.functions.times import parse_utc_millis

# The record in a payload. Every field is text and may be missing.
RECORD_FIELDS = ("url", "referrer", "user_agent", "host", "ip", "headers", "event_time")


def parse_payloads(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The messages whose payload is one JSON object, with ``fields`` in place of the payload."""
    # Behind a generator, the parse is not copied into every filter on its result.
    record = F.explode(F.array(parse_object(F.col("payload"), fields)))
    parsed = messages.withColumn("_record", record).filter(F.isnotnull("_record"))
    return parsed.select(*messages.drop("payload").columns, "_record.*")


def parse_traffic_records(messages: DataFrame, *fields: str) -> DataFrame:
    """``event_time`` and the other named fields of each record, with its ``event_timestamp``.

    Fields that are not asked for are checked for syntax but not decoded. The timestamp is null
    unless ``event_time`` is a real time in the exact format.
    """
    wanted = [name for name in RECORD_FIELDS if name in (*fields, "event_time")]
    event_timestamp = parse_utc_millis(F.col("event_time"))
    return parse_payloads(messages, wanted).withColumn(
        "event_timestamp", event_timestamp
    )


def parse_traffic_hits(messages: DataFrame, *fields: str) -> DataFrame:
    """The ``traffic_records`` that have a timestamp."""
    return parse_traffic_records(messages, *fields).filter(
        F.isnotnull("event_timestamp")
    )


def get_malformed_messages(messages: DataFrame) -> DataFrame:
    """The messages whose payload is not one JSON object."""
    return messages.filter(parse_object(F.col("payload"), ["event_time"]).isNull())
