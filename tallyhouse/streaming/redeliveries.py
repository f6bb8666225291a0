"""Deduplicate web traffic events, no matter how late they are redelivered.

The job deduplicates against the target table, so it accumulates no streaming state. Duplicates
share an event time, so each micro-batch is compared only with stored events from the hours it
covers. Retries are therefore idempotent: any rows already written are dropped as duplicates.

The retained record is the first occurrence in the first batch containing the event. It has the
lowest ``message_id`` if batches follow arrival order, which is not guaranteed for backlog files.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.ranking import first_per_key, order_asc_nulls_last
from tallyhouse.sources.messages import parse_traffic_hits
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.run import StreamRun

SECONDS_PER_HOUR = 60 * 60
FIELDS = ("ip", "referrer", "host", "url")
METADATA_COLUMNS = ("payload_sha256", "epoch_hour", "event_date")

UNIQUE_EVENTS = Table(
    "unique_events",
    """message_id bigint, received_at timestamp, ip string, event_timestamp timestamp,
    referrer string, host string, url string, payload_sha256 binary, epoch_hour bigint,
    event_date date""",
    partition_by=("event_date",),
    sort_by=("epoch_hour",),
)


def append_new_events(
    warehouse: Warehouse, messages: DataFrame, _batch_id: int = 0
) -> None:
    """Deduplicate hits by payload hash, keeping the first, and append those not yet stored."""
    hashed_df = messages.withColumn("payload_sha256", F.unhex(F.sha2("payload", 256)))
    event_time = F.col("event_timestamp")
    hour = F.floor(F.unix_seconds(event_time) / SECONDS_PER_HOUR)
    day = utc_date(event_time)
    hits_df = parse_traffic_hits(hashed_df, *FIELDS).withColumns(
        {"epoch_hour": hour, "event_date": day}
    )
    deduped_df = first_per_key(
        hits_df, ["payload_sha256"], order_asc_nulls_last("message_id")
    ).persist()
    try:
        dates, hours = deduped_df.agg(
            F.collect_set("event_date"), F.collect_set("epoch_hour")
        ).first()
        in_batch_hours = F.col("event_date").isin(dates) & F.col("epoch_hour").isin(
            hours
        )
        existing_df = (
            warehouse.read(UNIQUE_EVENTS)
            .filter(in_batch_hours)
            .select("payload_sha256")
        )
        warehouse.append(
            UNIQUE_EVENTS, deduped_df.join(existing_df, "payload_sha256", "left_anti")
        )
    finally:
        deduped_df.unpersist()


def start_unique_events(
    run: StreamRun, messages: DataFrame, warehouse: Warehouse
) -> list[StreamingQuery]:
    """Start the query that appends deduplicated events to ``UNIQUE_EVENTS``."""
    writer = messages.writeStream.foreachBatch(partial(append_new_events, warehouse))
    return [run.start(UNIQUE_EVENTS.name, writer)]
