"""Run the streaming jobs over stored tables and return the contents of their sinks."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.geolocation import with_location_fields
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.maintenance import compact_table
from tallyhouse.plans.messages import SITES, query_visitor_session_stats
from tallyhouse.scratch import stage
from tallyhouse.sources.compaction import FILE_BYTES
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.redeliveries import (
    METADATA_COLUMNS,
    UNIQUE_EVENTS,
    start_unique_events,
)
from tallyhouse.streaming.replay import Replay
from tallyhouse.streaming.run import LIVE_WATERMARK_DELAY, StreamRun
from tallyhouse.streaming.settings import STREAM_TOTALS, StreamSetup
from tallyhouse.streaming.sinks import Sink
from tallyhouse.streaming.user_activity import (
    read_current_activity,
    start_user_activity,
)

log = logging.getLogger(__name__)

HANDOVER = datetime(2023, 3, 30, 20, 2, 30, tzinfo=UTC)
COMPACTION = datetime(2023, 3, 31, 6, tzinfo=UTC)
DELIVERY_MINUTES = 8 * 60
# Less than the watermark delay, so a future-dated hit cannot close a window still receiving events.
MAX_LEAD_SECONDS = 5

type Job = Callable[[StreamRun, DataFrame, Sink], list[StreamingQuery]]

_start_host_counts = partial(jobs.start_hit_counts, tables=[jobs.HOST_HITS])


def replay_live(
    setup: StreamSetup,
    job: Job,
    deliveries: int | timedelta,
    handover: datetime | None = None,
) -> Warehouse:
    """Replay the stored messages through a job to simulate a live run, and store its totals.

    Messages received before ``handover`` are processed as a backlog. The rest are replayed in
    arrival order. ``deliveries`` is either the number of equal-sized deliveries or the arrival-time
    interval of each. A hit is dropped if an earlier delivery has closed its window, so smaller
    deliveries approximate a live run more closely.
    """
    replay = Replay(
        read_raw(setup.spark, setup.data_dir, "traffic_messages"), "message_id"
    )
    live_run = replace(setup.run, disorder=LIVE_WATERMARK_DELAY)

    def start_job(run: StreamRun) -> list[StreamingQuery]:
        return job(
            run,
            replay.stream(None if run is live_run else setup.batch_bytes),
            setup.sink,
        )

    in_backlog = F.col("received_at") < handover if handover else F.lit(False)
    if handover:
        replay.deliver(in_backlog)
        live_run.catch_up(start_job)
    for _ in replay.deliveries(deliveries, ~in_backlog):
        live_run.wait(start_job(live_run))
    live_run.end_input()
    live_run.work_off(start_job)
    for row in setup.store_totals().collect():
        log.info("%s dropped %d of %d events", row.job, row.dropped, row.arrived)
    return setup.warehouse


def _create_backlog_setup(
    spark: SparkSession, data_dir: str, **settings: int
) -> StreamSetup:
    """Set up a backlog run with one state store per core, as it never resumes on more cores."""
    run_options = {
        "backlog": True,
        "state_partitions": spark.sparkContext.defaultParallelism,
    }
    return StreamSetup(
        Warehouse.scratch(spark), data_dir, {"run": run_options | settings}
    )


def _process_backlog(spark: SparkSession, data_dir: str, *names: str) -> StreamSetup:
    setup = _create_backlog_setup(spark, data_dir)
    setup.run.finish(*(partial(setup.start, name) for name in names))
    return setup


def _run_hit_counts(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    setup = _create_backlog_setup(spark, data_dir)
    setup.run.finish(
        lambda run: jobs.start_hit_counts(run, setup.messages, setup.sink, [table])
    )
    return setup.warehouse.read(table)


def _run_live_host_counts(setup: StreamSetup, delivery_minutes: int) -> DataFrame:
    warehouse = replay_live(
        setup, _start_host_counts, timedelta(minutes=delivery_minutes)
    )
    return warehouse.read(jobs.HOST_HITS).filter(F.isnotnull("host"))


def stream_ingest_geodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed events: every parseable message, enriched with IP geolocation."""
    events = _process_backlog(spark, data_dir, "ingest").warehouse.read(
        jobs.PROCESSED_EVENTS
    )
    return with_location_fields(events.drop("received_date"))


def stream_republish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocated events as a consumer would parse them from the JSON stream."""
    return jobs.parse_geolocated_records(
        _process_backlog(spark, data_dir, "republish").located.read(spark)
    )


def stream_hits_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per five-minute event-time window and host."""
    return _run_hit_counts(spark, data_dir, jobs.HOST_HITS)


def stream_hits_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per five-minute event-time window, host and referrer."""
    return _run_hit_counts(spark, data_dir, jobs.REFERRER_HITS)


def stream_hits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per five-minute window and country from the republished events."""
    setup = _process_backlog(spark, data_dir, "republish", "country_counts")
    return setup.warehouse.read(jobs.COUNTRY_HITS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits by IP address and host."""
    return _process_backlog(spark, data_dir, "sessions").warehouse.read(jobs.SESSIONS)


def stream_visitor_session_stats(
    spark: SparkSession, data_dir: str, sites: tuple[str, ...] = SITES
) -> DataFrame:
    """Compute events per session by visitor and site from the session job's output table."""
    return query_visitor_session_stats(
        _process_backlog(spark, data_dir, "sessions").warehouse, sites
    )


def stream_late_drop(
    spark: SparkSession, data_dir: str, delivery_minutes: int = DELIVERY_MINUTES
) -> DataFrame:
    """Count hits per window and host, dropping late hits with the live 15-second watermark."""
    return _run_live_host_counts(
        _create_backlog_setup(spark, data_dir), delivery_minutes
    )


def stream_bounded_clock(
    spark: SparkSession,
    data_dir: str,
    delivery_minutes: int = DELIVERY_MINUTES,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
) -> DataFrame:
    """Count live hits per window and host, guarding the watermark against sender clock skew.

    A future-dated hit is counted in its own window without closing earlier windows prematurely.
    """
    setup = _create_backlog_setup(spark, data_dir, max_lead_seconds=max_lead_seconds)
    return _run_live_host_counts(setup, delivery_minutes)


def stream_live_totals(
    spark: SparkSession, data_dir: str, delivery_minutes: int = DELIVERY_MINUTES
) -> DataFrame:
    """Return how many hits the live count and session jobs each read, stored and dropped as late.

    The jobs restart for every delivery, and their totals accumulate across those runs.
    """

    def start_jobs(
        run: StreamRun, messages: DataFrame, sink: Sink
    ) -> list[StreamingQuery]:
        return _start_host_counts(run, messages, sink) + jobs.start_sessions(
            run, messages, sink
        )

    setup = _create_backlog_setup(spark, data_dir)
    interval = timedelta(minutes=delivery_minutes)
    totals = replay_live(setup, start_jobs, interval).read(STREAM_TOTALS)
    dropped_share = F.try_divide("dropped", "arrived").alias("dropped_share")
    return totals.select("job", "arrived", "stored", "dropped", dropped_share)


def stream_sessions_live(
    spark: SparkSession, data_dir: str, delivery_minutes: int = DELIVERY_MINUTES
) -> DataFrame:
    """Sessionize hits in a live run, where a late hit may be dropped or split a session."""
    setup = _create_backlog_setup(spark, data_dir)
    interval = timedelta(minutes=delivery_minutes)
    return replay_live(setup, jobs.start_sessions, interval).read(jobs.SESSIONS)


def stream_backlog_to_live(
    spark: SparkSession,
    data_dir: str,
    delivery_minutes: int = DELIVERY_MINUTES,
    handover: datetime = HANDOVER,
) -> DataFrame:
    """Count hits per window and host with a job that catches up on a backlog, then runs live."""
    setup = _create_backlog_setup(spark, data_dir)
    interval = timedelta(minutes=delivery_minutes)
    return replay_live(setup, _start_host_counts, interval, handover).read(
        jobs.HOST_HITS
    )


def stream_sink_compaction(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    compact_at: datetime = COMPACTION,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Return daily event table file stats before and after compaction, and final row counts."""
    setup = _create_backlog_setup(spark, data_dir)
    table = jobs.PROCESSED_EVENTS
    run, warehouse = setup.run, setup.warehouse
    replay = Replay(read_raw(spark, data_dir, "traffic_messages"), "message_id")
    events = jobs.geolocate_events(replay.stream(setup.batch_bytes), setup.ip_index)

    def ingest(num_deliveries: int, condition: Column) -> None:
        for _ in replay.deliveries(num_deliveries, condition):
            run.wait([setup.sink.append(run, table, events)])

    def agg_by_day(df: DataFrame, **measures: Column) -> DataFrame:
        return df.groupBy("received_date").agg(
            *(m.alias(name) for name, m in measures.items())
        )

    count = F.count("*")
    is_before_compaction = F.col("received_at") < compact_at
    ingest(deliveries, is_before_compaction)
    stats_before = stage(agg_by_day(warehouse.files(table), files_before=count))
    compact_table(warehouse, table.name, file_bytes)
    stats_after = stage(
        agg_by_day(
            warehouse.files(table), files_after=count, bytes_after=F.sum("length")
        )
    )
    compacted_counts = stage(agg_by_day(warehouse.read(table), compacted_rows=count))
    ingest(1, ~is_before_compaction)
    distinct_count = F.count_distinct("message_id")
    final_counts = agg_by_day(
        warehouse.read(table), row_count=count, distinct_messages=distinct_count
    )
    metrics = union_by_name(compacted_counts, final_counts, stats_before, stats_after)
    return agg_by_day(
        metrics, **{name: F.zeroifnull(F.max(name)) for name in metrics.columns[1:]}
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Deduplicate redelivered hits, keeping the first message for each payload."""
    setup = _create_backlog_setup(spark, data_dir)

    def start_job(run: StreamRun, messages: DataFrame, _: Sink) -> list[StreamingQuery]:
        return start_unique_events(run, messages, setup.warehouse)

    return (
        replay_live(setup, start_job, deliveries)
        .read(UNIQUE_EVENTS)
        .drop(*METADATA_COLUMNS)
    )


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, restarts: int = 1
) -> DataFrame:
    """Return per-host sink counts after stopping and resuming the ingest and hit count jobs.

    The jobs stop between deliveries, while their windows are still open.
    """
    setup = _create_backlog_setup(spark, data_dir)
    run, sink = setup.run, setup.sink
    replay = Replay(read_raw(spark, data_dir, "traffic_messages"), "message_id")
    messages = replay.stream(setup.batch_bytes)
    for _ in replay.deliveries(restarts + 1):
        ingest_queries = jobs.start_ingest(run, messages, None, sink)
        run.wait(ingest_queries + _start_host_counts(run, messages, sink))
    run.end_input()
    run.wait(_start_host_counts(run, messages, sink))
    events, window_counts = map(
        setup.warehouse.read, (jobs.PROCESSED_EVENTS, jobs.HOST_HITS)
    )
    return (
        union_by_name(events, window_counts)
        .groupBy("host")
        .agg(
            F.count("message_id").alias("sink_rows"),
            F.count_distinct("message_id").alias("distinct_messages"),
            F.zeroifnull(F.sum("num_hits")).alias("window_hits"),
        )
    )


def stream_users_cumulated(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay the event log in stored order and return each user's active dates and hit count."""
    setup = _create_backlog_setup(spark, data_dir)
    events = read_raw(spark, data_dir, "web_events").select("user_id", "event_time")
    replay = Replay(events, "_metadata.row_index")
    stream = replay.stream(setup.batch_bytes)
    for _ in replay.deliveries(deliveries):
        setup.run.wait(start_user_activity(setup.run, stream, setup.warehouse))
    return read_current_activity(setup.warehouse)
