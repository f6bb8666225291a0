"""Tests for late events, restarts and batch retries in the streaming jobs."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.operators.geolocation import index_ranges, register_sql_functions
from tallyhouse.plans.maintenance import compact_table
from tallyhouse.plans.messages import query_visitor_session_stats
from tallyhouse.session import setting
from tallyhouse.sources.database import Database
from tallyhouse.sources.raw import SCHEMAS, raw_path, stream_raw
from tallyhouse.sources.warehouse import MissingPartitionError, Table
from tallyhouse.streaming import jobs, redeliveries, user_activity
from tallyhouse.streaming.backlog import Backlog
from tallyhouse.streaming.clock import WatermarkClock
from tallyhouse.streaming.reports import replay_live
from tallyhouse.streaming.run import StreamRun
from tallyhouse.streaming.settings import (
    STREAM_TOTALS,
    StreamSetup,
    read_settings,
    run_streams,
)
from tallyhouse.streaming.sinks import WarehouseSink
from tallyhouse.streaming.topics import KafkaTopic, as_messages
from tallyhouse.streaming.totals import Totals
from tests.support import assert_rows, data_files, local_path, stopped_before

NOON = datetime(2023, 3, 30, 12, tzinfo=UTC)
KAFKA_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key binary, value binary"
)
BACKLOG_SETTINGS = {"run": {"backlog": True}}
ONE_FILE_PER_BATCH_SETTINGS = {"run": {"backlog": True, "batch_bytes": 1}}
HOST_COUNTS = partial(jobs.start_hit_counts, tables=[jobs.HOST_HITS])


def at(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


def hit(seconds: int) -> str:
    event_time = f"{at(seconds):%Y-%m-%dT%H:%M:%S}.000Z"
    return json.dumps({"host": "h", "ip": "0.0.0.1", "event_time": event_time})


def in_process_database() -> str:
    """Return the JDBC URL of a new in-memory Derby database embedded in the test JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def deliver(frame, tmp_path):
    """Seed ``tmp_path`` with one IP range and return a function to append ``traffic_messages``."""
    ip_ranges = frame(SCHEMAS["ip_ranges"], [(0, 9, "XA", None, None)])
    ip_ranges.write.parquet(raw_path(str(tmp_path), "ip_ranges"))
    message_ids = count()

    def append_messages(*payloads: str, received: int = 0) -> None:
        rows = [(next(message_ids), at(received), payload) for payload in payloads]
        messages = frame(SCHEMAS["traffic_messages"], rows)
        messages.coalesce(1).write.parquet(
            raw_path(str(tmp_path), "traffic_messages"), "append"
        )

    return append_messages


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


def work_off(setup: StreamSetup, *job_names: str) -> None:
    setup.run.wait(query for name in job_names for query in setup.start(name))


def delete_last_commits(run: StreamRun) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in local_path(run.checkpoints).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_event_is_dropped_after_window_closes(warehouse, deliver, tmp_path):
    # Two events per batch: 314 leaves the first window open for 20; 315 closes it before 30.
    deliver(*map(hit, [10, 314, 20, 315, 30, 310]))
    replay_live(
        StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS),
        HOST_COUNTS,
        deliveries=3,
    )
    assert_rows(warehouse.read(jobs.HOST_HITS), [(at(0), "h", 2), (at(300), "h", 3)])
    totals = warehouse.read(STREAM_TOTALS).select(
        "arrived", "dropped", "open", "has_ended"
    )
    assert_rows(totals, [(6, 1, 0, True)])


@pytest.mark.parametrize("settings", [BACKLOG_SETTINGS, ONE_FILE_PER_BATCH_SETTINGS])
def test_replay_drops_depend_only_on_arrival_time(
    warehouse, deliver, tmp_path, settings
):
    for second, received in [(315, 0), (20, 59), (30, 60)]:
        deliver(hit(second), received=received)
    replay_live(
        StreamSetup(warehouse, str(tmp_path), settings),
        HOST_COUNTS,
        timedelta(minutes=1),
    )
    assert_rows(warehouse.read(jobs.HOST_HITS), [(at(0), "h", 1), (at(300), "h", 1)])


def test_max_lead_bounds_watermark_for_future_dated_event(warehouse, deliver, tmp_path):
    for second, received in [(9_000_000, 0), (70, 70), (400, 400), (80, 460)]:
        deliver(hit(second), received=received)
    setup = StreamSetup(
        warehouse, str(tmp_path), {"run": {"backlog": True, "max_lead_seconds": 5}}
    )
    replay_live(setup, HOST_COUNTS, timedelta(minutes=1))
    assert_rows(
        warehouse.read(jobs.HOST_HITS), [(at(n), "h", 1) for n in (0, 300, 9_000_000)]
    )
    assert_rows(warehouse.read(STREAM_TOTALS).select("dropped", "open"), [(1, 0)])


def test_late_event_does_not_reopen_finalized_session(warehouse, deliver, tmp_path):
    # 50 falls within the first session and 300 would merge it with the second. Both are too late.
    deliver(*map(hit, [0, 100, 420, 50, 300, 430]))
    replay_live(
        StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS),
        jobs.start_sessions,
        deliveries=2,
    )
    sessions = warehouse.read(jobs.SESSIONS).drop(*jobs.SESSION_KEYS)
    assert_rows(sessions, [(at(0), at(400), 2), (at(420), at(730), 2)])
    assert_rows(warehouse.read(STREAM_TOTALS).select("dropped", "open"), [(2, 0)])


def test_session_stays_open_until_its_last_time_slot_closes(
    warehouse, deliver, tmp_path
):
    # 350 moves the watermark past 310, where the first session would end, but 305 is accepted.
    deliver(*map(hit, [10, 350, 351, 352, 305, 2000]))
    replay_live(
        StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS),
        jobs.start_sessions,
        deliveries=3,
    )
    sessions = warehouse.read(jobs.SESSIONS).drop(*jobs.SESSION_KEYS)
    assert_rows(sessions, [(at(10), at(652), 5), (at(2000), at(2300), 1)])


def test_out_of_order_backlog_is_batched_and_resumes_after_failure(
    warehouse, deliver, tmp_path
):
    seconds = [90_000, 5, 600, 10, 90_001]
    for second in seconds:
        deliver(hit(second))
    setup = StreamSetup(warehouse, str(tmp_path), ONE_FILE_PER_BATCH_SETTINGS)
    failing_stream = setup.messages.filter(
        F.assert_true(F.col("message_id") != 3).isNull()
    )
    with pytest.raises(StreamingQueryException):
        setup.run.finish(lambda run: HOST_COUNTS(run, failing_stream, setup.sink))
    assert setup.run.totals()[jobs.HOST_HITS.name].arrived == 3
    setup.run.finish(lambda run: HOST_COUNTS(run, setup.messages, setup.sink))
    expected = [(at(0), "h", 2), (at(600), "h", 1), (at(90_000), "h", 2)]
    assert_rows(warehouse.read(jobs.HOST_HITS), expected)
    totals = setup.run.totals()[jobs.HOST_HITS.name]
    assert totals.batches > totals.arrived == totals.stored == len(seconds)


@pytest.mark.parametrize("days", [1, 4])
def test_state_size_does_not_grow_with_backlog_time_span(
    warehouse, deliver, tmp_path, days
):
    def start_query(run: StreamRun):
        queries.extend(HOST_COUNTS(run, setup.messages, setup.sink))
        return queries[-1:]

    seconds = [day * 86_400 + n * 300 for n in range(100) for day in range(days)]
    deliver(*map(hit, seconds * 2))
    setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS)
    queries = []
    setup.run.finish(start_query)
    assert_rows(
        warehouse.read(jobs.HOST_HITS), [(at(second), "h", 2) for second in seconds]
    )
    state_operators = (
        batch.stateOperators[0] for query in queries for batch in query.recentProgress
    )
    assert max(op.numRowsTotal + op.numRowsRemoved for op in state_operators) == 100
    assert not data_files(setup.run.checkpoints)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Totals, "add_to"), (Backlog, "release"), (WatermarkClock, "close_until")],
)
def test_interrupted_backlog_resumes_and_is_not_skipped(
    warehouse, deliver, tmp_path, owner, step
):
    # The first session spans the boundary between two backlog time ranges.
    deliver(*map(hit, [43_300, 43_150, 43_170, 43_190, 90_000]))
    setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS)
    with stopped_before(owner, step):
        setup.run.finish(partial(setup.start, "sessions"))
    with pytest.raises(ValueError, match="was stopped in its backlog"):
        StreamSetup(warehouse, str(tmp_path), {}).start("sessions")
    setup.run.finish(partial(setup.start, "sessions"))
    sessions = warehouse.read(jobs.SESSIONS).drop(*jobs.SESSION_KEYS)
    assert_rows(sessions, [(at(43_150), at(43_600), 4), (at(90_000), at(90_300), 1)])
    assert_rows(
        setup.store_totals().select("arrived", "stored", "dropped"), [(5, 5, 0)]
    )


def test_totals_are_exact_regardless_of_crash_point(warehouse, deliver, tmp_path):
    setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS)
    live_run = StreamRun(setup.run.checkpoints, interval=None)
    start_queries = partial(HOST_COUNTS, messages=setup.messages, sink=setup.sink)
    deliver(hit(10), hit(400))
    with stopped_before(Totals, "add_to", lambda totals, *_: totals.stored):
        live_run.wait(start_queries(live_run))
    deliver(hit(20), hit(30), hit(410))
    # Leave this query's progress unread to simulate a crash right after its last commit.
    start_queries(live_run)[0].awaitTermination()
    assert_rows(
        setup.store_totals().select("arrived", "stored", "dropped", "open"),
        [(5, 1, 2, 2)],
    )

    delete_last_commits(live_run)
    deliver(hit(40), hit(420))
    live_run.catch_up(start_queries)
    live_run.finish(start_queries)
    assert_rows(
        setup.store_totals().select("arrived", "stored", "dropped", "open"),
        [(7, 4, 3, 0)],
    )
    assert_rows(warehouse.read(jobs.HOST_HITS), [(at(0), "h", 1), (at(300), "h", 3)])


def test_batch_retry_after_compaction_is_idempotent(warehouse, deliver, tmp_path):
    settings = {"run": {"backlog": True, "batch_bytes": 1, "compact_every": 2}}
    setup = StreamSetup(warehouse, str(tmp_path), settings)
    table = jobs.PROCESSED_EVENTS
    for second in range(3):
        deliver(hit(second))
    events = jobs.geolocate_events(setup.messages, None)
    setup.run.wait([setup.sink.append(setup.run, table, events)])
    assert warehouse.files(table).count() == 2
    compact_table(warehouse, table.name)
    assert len(data_files(warehouse.folder(table))) == 1
    delete_last_commits(setup.run)
    deliver(hit(3))
    setup.run.wait([setup.sink.append(setup.run, table, events)])
    stored_ids = warehouse.spark.sql(
        f"SELECT message_id FROM {warehouse.sql_name(table)}"
    )
    assert_rows(stored_ids, [(n,) for n in range(4)])


def test_live_run_after_finished_backlog_fails_before_reading(
    warehouse, deliver, tmp_path
):
    deliver(hit(1))
    backlog_setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS)
    backlog_setup.run.finish(partial(backlog_setup.start, "sessions"))
    deliver(hit(700))
    offsets_dir = backlog_setup.run.checkpoints / jobs.SESSIONS.name / "offsets"
    offsets_before = offsets_dir.names()
    with pytest.raises(ValueError, match="has ended"):
        StreamSetup(warehouse, str(tmp_path), {}).start("sessions")
    (tmp_path / "live.toml").write_text('jobs = ["sessions"]')
    with pytest.raises(ValueError, match="has ended"):
        run_streams(warehouse, str(tmp_path), str(tmp_path / "live.toml"))
    assert offsets_dir.names() == offsets_before


def test_catch_up_writes_closed_windows_and_keeps_open_window_state(
    warehouse, deliver, tmp_path
):
    for second in (610, 5, 320):
        deliver(hit(second))
    setup = StreamSetup(warehouse, str(tmp_path), ONE_FILE_PER_BATCH_SETTINGS)
    live_run = StreamRun(setup.run.checkpoints, interval=None)
    live_run.catch_up(lambda run: HOST_COUNTS(run, setup.messages, setup.sink))
    assert_rows(warehouse.read(jobs.HOST_HITS), [(at(0), "h", 1)])
    deliver(hit(599), hit(6), hit(620), hit(915))
    live_run.wait(HOST_COUNTS(live_run, setup.messages, setup.sink))
    expected = [(at(0), "h", 1), (at(300), "h", 2), (at(600), "h", 2)]
    assert_rows(warehouse.read(jobs.HOST_HITS), expected)
    assert live_run.totals()[jobs.HOST_HITS.name].dropped == 1


def test_backlog_can_be_finalized_incrementally_by_time_range(
    warehouse, deliver, tmp_path
):
    deliver(hit(900), hit(1))
    path = tmp_path / "streams.toml"
    path.write_text(
        'jobs = ["sessions"]\nrun.backlog = true\nrun.complete_until = 2023-03-30T12:10:00Z\n'
    )
    totals = run_streams(warehouse, str(tmp_path), str(path))
    assert_rows(totals.select("stored", "open", "has_ended"), [(1, 1, False)])
    assert_rows(warehouse.read(jobs.SESSIONS).select("session_start"), [(at(1),)])


def test_live_jobs_emit_closed_windows_and_keep_running(warehouse, deliver, tmp_path):
    deliver(hit(10), hit(400))
    setup = StreamSetup(warehouse, str(tmp_path), {"run": {"interval_seconds": 0.1}})
    queries = setup.start("hit_counts")
    try:
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert_rows(warehouse.read(jobs.HOST_HITS), [(at(0), "h", 1)])
    assert_rows(warehouse.read(jobs.REFERRER_HITS), [(at(0), "h", None, 1)])


def test_live_sessions_are_preaggregated_before_shuffle(
    warehouse, deliver, tmp_path, capsys
):
    deliver(*map(hit, [*range(120)] * 10))
    setup = StreamSetup(warehouse, str(tmp_path), {})
    live_run = StreamRun(setup.run.checkpoints, interval=None)
    (query,) = setup.start("sessions", live_run)
    live_run.wait([query])
    query.explain()
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert query.recentProgress[0].stateOperators[-1].numRowsUpdated == 2


def test_open_sessions_survive_restart_and_merge_on_late_event(
    warehouse, deliver, tmp_path
):
    setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS)
    deliver(hit(0), hit(600), hit(5000))
    work_off(setup, "sessions")
    assert warehouse.read(jobs.SESSIONS).isEmpty()
    deliver(hit(300))
    setup.run.end_input()
    work_off(setup, "sessions")
    assert setup.run.totals()[jobs.SESSIONS.name].arrived == 4
    sessions = warehouse.read(jobs.SESSIONS).drop(*jobs.SESSION_KEYS)
    assert_rows(sessions, [(at(0), at(900), 3), (at(5000), at(5300), 1)])

    stats = query_visitor_session_stats(warehouse, sites=("H", "h"))
    assert_rows(stats, [("h", "0.0.0.1", 2, 4, 2.0, 2.0)])

    deliver(hit(6000))
    with pytest.raises(RuntimeError, match="after the end of the backlog"):
        work_off(setup, "sessions")


@pytest.mark.parametrize("in_database", [False, True])
def test_batch_retry_writes_no_duplicates(warehouse, deliver, tmp_path, in_database):
    db_settings = {"database": {"url": in_process_database()}} if in_database else {}
    setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS | db_settings)
    deliver(hit(1), hit(1), "not json")
    work_off(setup, "ingest", "republish")
    delete_last_commits(setup.run)
    deliver(hit(2))
    for _ in range(2):
        work_off(setup, "ingest", "republish")
    store = setup.sink.database if in_database else warehouse
    events = store.read(jobs.PROCESSED_EVENTS).select(
        "message_id", "event_timestamp", "url"
    )
    assert_rows(events, [(0, at(1), None), (1, at(1), None), (3, at(2), None)])
    assert_rows(store.read(jobs.REJECTED_MESSAGES), [(2, NOON, "not json")])
    assert setup.located.read(warehouse.spark).count() == 3


def test_rejects_resuming_table_from_different_checkpoint(warehouse, deliver, tmp_path):
    deliver(hit(1))
    work_off(StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS), "ingest")
    other_checkpoint_settings = {"run": {"checkpoints": str(tmp_path / "elsewhere")}}
    with pytest.raises(ValueError, match="processed_events was not written from"):
        StreamSetup(warehouse, str(tmp_path), other_checkpoint_settings).start("ingest")


def test_append_once_deduplicates_rows_staged_by_task_retry(spark, frame):
    database = Database(spark, in_process_database())
    job_id = uuid.uuid4()
    table = Table("pairs", "first string, second string")
    database.prepare(table)
    rows = [("a", None), (None, "a")]
    # Stage both copies in one task: Derby can fail if two tasks race for the first identity value.
    database.append_once(table, frame(table.columns, rows * 2).coalesce(1), job_id, 0)
    database.append_once(
        table, frame(table.columns, [("other", "job")]), uuid.uuid4(), 0
    )
    assert_rows(database.read(table), [*rows, ("other", "job")])


def test_chained_jobs_run_from_settings_file(warehouse, deliver, tmp_path):
    deliver(hit(900), hit(1))
    path = tmp_path / "streams.toml"
    path.write_text('jobs = ["republish", "country_counts"]\nrun.backlog = true\n')
    run_streams(warehouse, str(tmp_path), str(path))
    assert_rows(
        warehouse.read(jobs.COUNTRY_HITS), [(at(0), "XA", 1), (at(900), "XA", 1)]
    )


def test_query_failure_stops_other_queries(spark, warehouse, deliver, tmp_path):
    deliver(hit(1))
    run = StreamRun(warehouse.root / "checkpoints")
    messages = stream_raw(spark, str(tmp_path), "traffic_messages", batch_bytes=1)
    healthy = run.start("healthy", messages.writeStream.format("noop"))
    failing = run.start(
        "failing", messages.select(F.raise_error("x")).writeStream.format("noop")
    )
    with pytest.raises(StreamingQueryException):
        run.wait([healthy, failing])
    assert not healthy.isActive


def test_sql_ip_lookup_supports_streaming_input(
    spark, warehouse, frame, deliver, tmp_path
):
    deliver("0.0.0.1", "0.0.1.0")
    register_sql_functions(
        index_ranges(frame(SCHEMAS["ip_ranges"], [(0, 9, "XA", "s", "c")]))
    )
    messages = stream_raw(spark, str(tmp_path), "traffic_messages", batch_bytes=1)
    geodata = spark.sql(
        "SELECT locate_ip(payload) AS geodata FROM {messages}", messages=messages
    )
    run = StreamRun.backlog(warehouse.root / "checkpoints")
    table = Table("geo", "geodata string")
    run.wait([WarehouseSink(warehouse).append(run, table, geodata)])
    assert_rows(
        warehouse.read(table), [('{"country":"XA","state":"s","city":"c"}',), ("{}",)]
    )


def test_user_activity_is_idempotent_and_merges_late_dates_in_order(warehouse, frame):
    def make_events(*days: int):
        rows = [(1, datetime(2023, 1, day)) for day in days]
        return frame("user_id bigint, event_time timestamp_ntz", rows)

    for batch_id, batch in [
        (0, make_events(5)),
        (1, make_events(2, 5)),
        (1, make_events(2, 5)),
        (2, make_events()),
    ]:
        user_activity.apply_batch(warehouse, batch, batch_id)
    dates = [date(2023, 1, 2), date(2023, 1, 5)]
    assert_rows(user_activity.read_current_activity(warehouse), [(1, dates, *dates, 3)])
    with pytest.raises(MissingPartitionError, match="is at batch 2"):
        user_activity.apply_batch(warehouse, make_events(5), 0)


def test_small_batch_writes_only_affected_users_and_layers_are_compacted(
    spark, warehouse, monkeypatch
):
    def make_events(num_users: int, day: int):
        event_time = F.lit(date(2023, 1, day)).cast("timestamp_ntz").alias("event_time")
        return spark.range(num_users).select(F.col("id").alias("user_id"), event_time)

    monkeypatch.setattr(user_activity, "FAN_IN", 3)
    user_activity.apply_batch(warehouse, make_events(500, 1), 0)
    rows_written = []
    for batch_id in range(1, 7):
        before = data_files(warehouse.root)
        user_activity.apply_batch(warehouse, make_events(1, batch_id), batch_id)
        rows_written.append(
            spark.read.parquet(*map(str, data_files(warehouse.root) - before)).count()
        )
    assert rows_written == [1, 500, 1, 1, 1, 1]
    users = user_activity.read_current_activity(warehouse).groupBy(
        F.size("dates_active"), "num_hits"
    )
    assert_rows(users.count(), [(1, 1, 499), (6, 7, 1)])


def test_redeliveries_are_deduplicated_across_batches_and_restarts(
    warehouse, deliver, tmp_path
):
    setup = StreamSetup(warehouse, str(tmp_path), BACKLOG_SETTINGS)
    deliver(hit(1), hit(1), f" {hit(1)}", "{}")
    work_off(setup, "unique_events")
    delete_last_commits(setup.run)
    deliver(hit(900_000), hit(1), hit(2))
    work_off(setup, "unique_events")
    events = warehouse.read(redeliveries.UNIQUE_EVENTS).select(
        "message_id", "event_timestamp"
    )
    assert_rows(events, [(0, at(1)), (2, at(1)), (4, at(900_000)), (6, at(2))])


def test_credentials_are_read_from_environment_and_omitted_from_repr(
    tmp_path, monkeypatch
):
    # The broker and credentials are dummy test values.
    monkeypatch.setenv("TOPIC_SECRET", 'se"cret')
    path = tmp_path / "streams.toml"
    path.write_text(
        '[source]\nservers = "broker.example:9093"\ntopic = "traffic"\n'
        'username = "reader"\npassword = "${TOPIC_SECRET}"\noptions.maxOffsetsPerTrigger = "9"\n'
    )
    topic = KafkaTopic(**read_settings(str(path))["source"])
    options = topic.connection_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="reader" password="se\\"cret";'
    )
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["maxOffsetsPerTrigger"] == "9"
    assert "cret" not in repr(topic)


def test_kafka_message_ids_are_unique_across_partitions(frame):
    records = frame(
        KAFKA_SCHEMA, [(0, 1, NOON, b"7", "é".encode()), (1, 1, NOON, None, None)]
    )
    assert_rows(
        as_messages(records), [(65536, NOON, "é", b"7"), (65537, NOON, None, None)]
    )


def test_duplicate_kafka_record_is_counted_once(spark, warehouse, frame, tmp_path):
    record = {
        "event_timestamp": "2023-03-30T12:00:01.000Z",
        "geodata": '{"country":"XA"}',
    }
    for offset, key in enumerate([b"1", b"2", b"1"]):
        record_df = frame(
            KAFKA_SCHEMA, [(0, offset, NOON, key, json.dumps(record).encode())]
        )
        record_df.coalesce(1).write.parquet(str(tmp_path), "append")
    reader = spark.readStream.schema(KAFKA_SCHEMA).option("maxFilesPerTrigger", 2)
    records = as_messages(reader.parquet(str(tmp_path)))
    sink = WarehouseSink(warehouse)
    backlog_run = StreamRun.backlog(warehouse.root / "checkpoints")
    backlog_run.finish(lambda run: jobs.start_country_counts(run, records, sink))
    assert_rows(warehouse.read(jobs.COUNTRY_HITS), [(NOON, "XA", 2)])
