"""Streaming job execution: checkpoint locations, triggers and watermark delays."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.times import to_micros
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.backlog import CLOSING, DONE, Backlog
from tallyhouse.streaming.clock import MAX_TIME_MICROS, WatermarkClock, as_interval
from tallyhouse.streaming.totals import Totals

log = logging.getLogger(__name__)

LIVE_WATERMARK_DELAY = timedelta(seconds=15)
LIVE_TRIGGER_INTERVAL = timedelta(seconds=10)
RANGE_LENGTH = timedelta(days=1)
# Spark watermarks have millisecond precision.
MILLISECOND = to_micros(timedelta(milliseconds=1))
BACKLOGS = "backlogs"
CLOCKS = "clocks"
TOTALS = "totals"

# Starts or resumes one or more jobs with the given run configuration.
type Starter = Callable[["StreamRun"], Iterable[StreamingQuery]]


@dataclass(frozen=True)
class StreamRun:
    """Configuration for starting or resuming a set of streaming jobs.

    ``disorder`` is the watermark delay: how far an event may lag the latest one and still count.
    Use None for a backlog, where nothing is late and windows stay open until explicitly closed.

    ``interval`` is the trigger interval between micro-batches, each of which is checkpointed. With
    None, a job processes the available data, batched by its source's limits, and then stops.

    ``state_partitions`` is the number of state stores for a job's open windows and defaults to the
    session's shuffle partitions. It is fixed when the job first starts, and every store is
    committed after every batch, however little state it holds.

    ``max_lead`` limits how far past its arrival time an event may advance the watermark clock. A
    backlog is processed in ranges of ``range_length``, so state holds one range's windows at a time.
    """

    checkpoints: Folder
    disorder: timedelta | None = LIVE_WATERMARK_DELAY
    interval: timedelta | None = LIVE_TRIGGER_INTERVAL
    state_partitions: int | None = None
    max_lead: timedelta | None = None
    range_length: timedelta = RANGE_LENGTH
    staging: bool = False
    _started: dict[str, tuple[str, Totals]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def backlog(
        cls, checkpoints: Folder, state_partitions: int | None = None
    ) -> "StreamRun":
        """Create a run that drops no events as late and stops once it has caught up."""
        return cls(
            checkpoints, disorder=None, interval=None, state_partitions=state_partitions
        )

    def clock(self, job: str) -> WatermarkClock:
        """Return the watermark clock for the named job."""
        return WatermarkClock(
            self.checkpoints / CLOCKS / job, self.disorder, self.max_lead
        )

    def backlog_of(self, job: str) -> Backlog:
        """Return the backlog of staged events for the named job."""
        return Backlog(self.checkpoints / BACKLOGS / job, self.range_length)

    def stream_id(self, job: str) -> str | None:
        """Return the job's checkpointed query ID, which has the same lifetime as its batch IDs."""
        return (self.checkpoints / job).read_json("metadata").get("id")

    def closed_until(self, job: str, batch_id: int) -> int:
        """Read a batch's watermark from the offset log, which Spark writes before the batch runs."""
        log_entry = (self.checkpoints / job / "offsets").read_note(str(batch_id))
        watermark_ms = (
            json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]
            if log_entry
            else 0
        )
        return watermark_ms * MILLISECOND - MAX_TIME_MICROS

    def totals(self) -> dict[str, Totals]:
        """Return the totals of each job that has run in this checkpoint directory."""
        return {
            job: self._totals_of(job)
            for job in sorted((self.checkpoints / TOTALS).names())
        }

    def start(self, job: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start the named job, or resume it from its checkpoint."""
        if self.disorder is not None:
            self._require_open(job)
            self._require_phase(job, DONE)
        elif not self.staging:
            self._require_phase(job, DONE, CLOSING)
        if self.interval is None:
            return self._launch(job, writer.trigger(availableNow=True))
        return self._launch(
            job, writer.trigger(processingTime=as_interval(self.interval))
        )

    def complete_last_batch(
        self, job: str, build_writer: Callable[[], DataStreamWriter]
    ) -> None:
        """If the job was stopped mid-batch, rerun only that uncommitted batch."""
        planned, committed = (
            (self.checkpoints / job / log_dir).names()
            for log_dir in ("offsets", "commits")
        )
        if any(name.isdigit() for name in planned - committed):
            self.wait([self._launch(job, build_writer().trigger(once=True))])

    def start_to_folder(
        self, job: str, writer: DataStreamWriter, path: str
    ) -> StreamingQuery:
        """Start or resume a file sink job, whose metadata log Spark keeps in the output folder.

        Raises ValueError if the log has entries but the job has no checkpoint, because Spark would
        treat the new batches as already committed and silently skip them.
        """
        metadata_log = Folder(self.checkpoints.spark, path) / "_spark_metadata"
        if metadata_log.names() and not self.checkpoints.has(job):
            raise ValueError(f"{path} was not written from {self.checkpoints.path}")
        return self.start(job, writer.option("path", path))

    def wait(self, queries: Iterable[StreamingQuery]) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise."""
        running = []
        try:
            running.extend(queries)
            while not all([query.awaitTermination(1) for query in running]):
                pass
        finally:
            for query in running:
                query.stop()
        for job, initial_totals in (self._started[query.id] for query in running):
            if dropped := self._totals_of(job).dropped - initial_totals.dropped:
                if self.clock(job).has_ended:
                    raise RuntimeError(
                        f"Events came after the end of the backlog of {job}"
                    )
                log.warning(
                    "%s dropped %d events that came for closed windows", job, dropped
                )

    def work_off(self, starter: Starter, staging: bool = False) -> list[str]:
        """Process all available input without letting events advance the jobs' watermarks.

        Returns the names of the windowed jobs that ran.
        """
        backlog_run = replace(
            self, disorder=None, interval=None, staging=staging, _started={}
        )
        backlog_run.wait(starter(backlog_run))
        started_jobs = {job for job, _ in backlog_run._started.values()}
        return sorted((self.checkpoints / CLOCKS).names() & started_jobs)

    def catch_up(self, *starters: Starter) -> None:
        """Process the backlog without dropping events, and advance each job to its live watermark.

        Windows behind the watermark are written to the sink. The rest stay open for this live run.
        """

        def get_live_watermark(job: str) -> int:
            latest_micros = self._totals_of(job).newest_micros
            return (
                -MAX_TIME_MICROS
                if latest_micros is None
                else latest_micros - to_micros(self.disorder)
            )

        for job in (self.checkpoints / CLOCKS).names():
            self._require_open(job)
        self._by_ranges(starters, get_live_watermark)

    def finish(self, *starters: Starter, until_micros: int = MAX_TIME_MICROS) -> None:
        """Process the backlog without dropping events and close windows, by default permanently."""
        self._by_ranges(starters, lambda _: until_micros)

    def end_input(self, *jobs: str) -> None:
        """Mark the end of input for jobs that have caught up, by default all of them.

        This is irreversible. Their open windows are flushed the next time they process input.
        """
        for job in jobs or (self.checkpoints / CLOCKS).names():
            self._require_phase(job, DONE)
            self.clock(job).close_until(MAX_TIME_MICROS)

    def _by_ranges(
        self, starters: Iterable[Starter], get_watermark: Callable[[str], int]
    ) -> None:
        """Process backlogs by time range. Starters run sequentially, as one may feed the next."""
        for starter in starters:
            backlogs = {
                job: self.backlog_of(job)
                for job in self.work_off(starter, staging=True)
            }
            pending = {job: backlog.turns() for job, backlog in backlogs.items()}
            for backlog in backlogs.values():
                backlog.enter(CLOSING)
            while pending:
                for job, ranges in pending.items():
                    if ranges:
                        backlogs[job].release(ranges[0])
                    complete_until = (
                        ranges[0].end_micros - MILLISECOND
                        if ranges[1:]
                        else MAX_TIME_MICROS
                    )
                    self.clock(job).close_until(min(complete_until, get_watermark(job)))
                self.work_off(starter)
                pending = {
                    job: ranges[1:] for job, ranges in pending.items() if ranges[1:]
                }
            for backlog in backlogs.values():
                backlog.enter(DONE)

    def _launch(self, job: str, writer: DataStreamWriter) -> StreamingQuery:
        initial_totals = self._totals_of(job)
        with shuffle_partitions(self.checkpoints.spark, self.state_partitions):
            query = writer.option(
                "checkpointLocation", (self.checkpoints / job).path
            ).start()
        self._started[query.id] = job, initial_totals
        return query

    def _totals_of(self, job: str) -> Totals:
        return Totals.load(self.checkpoints / TOTALS / job)

    def _require_phase(self, job: str, *allowed_phases: str) -> None:
        if self.backlog_of(job).phase not in allowed_phases:
            raise ValueError(
                f"{job} was stopped in its backlog; catch up or finish that first"
            )

    def _require_open(self, job: str) -> None:
        if self.clock(job).has_ended:
            raise ValueError(
                f"The input of {job} has ended in {self.checkpoints.path}, so a live run would"
                " drop every event. To go from a backlog to live, catch up instead of ending it."
            )
