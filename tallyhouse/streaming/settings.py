"""Run the streaming jobs with the source, sink and credentials from a settings file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from functools import cached_property, partial
from pathlib import Path
from string import Template

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import to_micros
from tallyhouse.operators.geolocation import index_ranges
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.database import Database
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.raw import read_raw, stream_raw
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.redeliveries import start_unique_events
from tallyhouse.streaming.run import (
    LIVE_WATERMARK_DELAY,
    LIVE_TRIGGER_INTERVAL,
    RANGE_LENGTH,
    StreamRun,
)
from tallyhouse.streaming.sinks import COMPACT_EVERY, DatabaseSink, Sink, WarehouseSink
from tallyhouse.streaming.topics import FolderTopic, KafkaTopic, Topic
from tallyhouse.streaming.user_activity import start_user_activity

# Roughly what one core parses in ten seconds, so a backlog run also checkpoints that often.
BATCH_BYTES_PER_CORE = 32 * 2**20

STREAM_TOTALS = Table(
    "stream_totals",
    """job string, batches bigint, arrived bigint, stored bigint, dropped bigint, open bigint,
    has_ended boolean""",
)


def read_settings(path: str) -> dict:
    """Read a TOML file, expanding ``${NAME}`` environment variables in its values."""

    def expand_env_vars(value):
        if isinstance(value, dict):
            return {
                key: expand_env_vars(nested_value)
                for key, nested_value in value.items()
            }
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )

    return expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))


class StreamSetup:
    """The run configuration, sources and sinks built from the settings listed in the README.

    Unconfigured sources and sinks default to the raw tables in ``data_dir`` and the warehouse.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str, settings: Mapping) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.data_dir = data_dir
        self.settings = settings

    @cached_property
    def run(self) -> StreamRun:
        options = self.settings.get("run", {})
        default_folder = self.warehouse.root / "checkpoints"
        checkpoints = Folder(
            self.spark, options.get("checkpoints", default_folder.path)
        )

        def get_duration(key: str, default: timedelta | None) -> timedelta | None:
            unit = key.rpartition("_")[2]
            return timedelta(**{unit: options[key]}) if key in options else default

        live_run = StreamRun(
            checkpoints,
            get_duration("disorder_seconds", LIVE_WATERMARK_DELAY),
            get_duration("interval_seconds", LIVE_TRIGGER_INTERVAL),
            options.get("state_partitions"),
            get_duration("max_lead_seconds", None),
            get_duration("range_hours", RANGE_LENGTH),
        )
        return (
            replace(live_run, disorder=None, interval=None)
            if options.get("backlog")
            else live_run
        )

    @cached_property
    def batch_bytes(self) -> int:
        default = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.settings.get("run", {}).get("batch_bytes", default)

    @cached_property
    def messages(self) -> DataFrame:
        if "source" in self.settings:
            return KafkaTopic(**self.settings["source"]).stream(
                self.spark, self.batch_bytes
            )
        return stream_raw(
            self.spark, self.data_dir, "traffic_messages", self.batch_bytes
        )

    @cached_property
    def sink(self) -> Sink:
        if "database" not in self.settings:
            compact_every = self.settings.get("run", {}).get(
                "compact_every", COMPACT_EVERY
            )
            return WarehouseSink(self.warehouse, compact_every)
        properties = dict(self.settings["database"])
        return DatabaseSink(Database(self.spark, properties.pop("url"), properties))

    @cached_property
    def located(self) -> Topic:
        default = {"path": (self.warehouse.root / "located_events").path}
        options = self.settings.get("located", default)
        return KafkaTopic(**options) if "topic" in options else FolderTopic(**options)

    @cached_property
    def ip_index(self) -> DataFrame:
        """The IP range index, checkpointed to avoid recomputing it for every micro-batch."""
        return checkpoint(
            index_ranges(read_raw(self.spark, self.data_dir, "ip_ranges"))
        )

    def start(self, job: str, run: StreamRun | None = None) -> list[StreamingQuery]:
        """Start or resume the named job. ``run`` defaults to the one built from the settings."""
        run = run or self.run
        match job:
            case "ingest":
                return jobs.start_ingest(run, self.messages, self.ip_index, self.sink)
            case "republish":
                return jobs.start_republish(
                    run, self.messages, self.ip_index, self.located
                )
            case "hit_counts":
                return jobs.start_hit_counts(run, self.messages, self.sink)
            case "country_counts":
                records = self.located.stream(self.spark, self.batch_bytes)
                return jobs.start_country_counts(run, records, self.sink)
            case "sessions":
                return jobs.start_sessions(run, self.messages, self.sink)
            case "unique_events":
                return start_unique_events(run, self.messages, self.warehouse)
            case "user_activity":
                events = stream_raw(
                    self.spark, self.data_dir, "web_events", self.batch_bytes
                )
                return start_user_activity(run, events, self.warehouse)
        raise ValueError(f"There is no streaming job called {job}")

    def store_totals(self) -> DataFrame:
        """Overwrite the totals table with each windowed job's read, stored and dropped counts."""
        rows = [
            asdict(totals) | {"job": job, "open": totals.open, "has_ended": has_ended}
            for job, totals in self.run.totals().items()
            if (has_ended := self.run.clock(job).has_ended) or totals.arrived
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(STREAM_TOTALS.schema))
        return self.warehouse.overwrite(
            STREAM_TOTALS, self.spark.createDataFrame(arrow_table)
        )


def run_streams(warehouse: Warehouse, data_dir: str, settings: str) -> DataFrame:
    """Run the jobs in a settings file: live, over a backlog, or over a backlog and then live."""
    setup = StreamSetup(warehouse, data_dir, read_settings(settings))
    run = setup.run
    options = setup.settings.get("run", {})
    starters = [partial(setup.start, name) for name in setup.settings["jobs"]]
    if not options.get("backlog"):
        if options.get("catch_up", True):
            run.catch_up(*starters)
        run.wait(query for starter in starters for query in starter(run))
    elif complete_until := options.get("complete_until"):
        run.finish(
            *starters,
            until_micros=to_micros(complete_until - datetime.fromtimestamp(0, UTC)),
        )
    else:
        run.finish(*starters)
    return setup.store_totals()


def stream_totals(warehouse: Warehouse, settings: str) -> DataFrame:
    """Save the current read, stored and dropped counts of the windowed streaming jobs."""
    return StreamSetup(warehouse, "", read_settings(settings)).store_totals()
