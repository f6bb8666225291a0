"""The watermark clock that controls when a streaming job opens and closes windows.

Spark closes a window only after an event advances the watermark past it. This clock also reads
marker files from a directory, so windows can be closed once their input is known to be complete.
Backlog and live runs share the same clock and differ only in watermark delay, so either can
resume from the other.
"""

import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.functions.times import to_micros, shift_timestamp
from tallyhouse.sources.folders import Folder

CLOCK_COLUMN = "_clock"

# Exceeds the gap between any two timestamps with four-digit years. Spark's watermark starts in
# 1970, so the clock is shifted this far ahead of event time to avoid dropping earlier events.
MAX_DURATION = timedelta(days=366 * 10_000)
MAX_TIME_MICROS = to_micros(MAX_DURATION)


@dataclass(frozen=True)
class WatermarkClock:
    """Controls a single job's watermark.

    ``disorder`` is the allowed lateness. If None, windows close only through ``close_until``.

    ``max_lead`` caps how far past its ingestion time an event can advance the clock. A far-future
    event then stays in its own open window instead of closing all earlier windows.
    """

    notes: Folder
    disorder: timedelta | None
    max_lead: timedelta | None = None

    def reading(self, event_time: Column, received_at: Column) -> Column:
        """Return the event time, capped at ``received_at + max_lead`` if ``max_lead`` is set."""
        return (
            event_time
            if self.max_lead is None
            else F.least(event_time, shift_timestamp(received_at, self.max_lead))
        )

    def follow(self, events: DataFrame, time_col: str, watermark_col: str) -> DataFrame:
        """Replace ``watermark_col`` with a watermarked ``CLOCK_COLUMN`` derived from ``time_col``.

        Rows with a null event time are dropped.
        """
        delay = MAX_DURATION if self.disorder is None else self.disorder
        self.notes.create()
        markers_df = events.sparkSession.readStream.text(self.notes.path)
        marker_ts = F.timestamp_micros(
            F.col("value").cast("bigint") + to_micros(MAX_DURATION + delay)
        )
        watermarked_df = (
            events.withColumn(
                watermark_col, shift_timestamp(F.col(watermark_col), MAX_DURATION)
            )
            .unionByName(
                markers_df.select(marker_ts.alias(watermark_col)),
                allowMissingColumns=True,
            )
            .withWatermark(watermark_col, as_interval(delay))
        )
        # Reference watermark_col so Spark cannot drop marker rows before they reach the watermark.
        clock_time = to_clock_time(
            F.when(F.isnotnull(watermark_col), F.col(time_col)),
            watermarked_df.schema[watermark_col],
        )
        return (
            watermarked_df.select("*", clock_time)
            .drop(watermark_col)
            .filter(F.isnotnull(CLOCK_COLUMN))
        )

    def close_until(self, epoch_micros: int) -> None:
        """Write a marker so the job's next run closes windows ending by ``epoch_micros``."""
        self.notes.write_note(
            f"until_{epoch_micros}_{uuid.uuid4().hex}", str(epoch_micros)
        )

    @property
    def told_until(self) -> int:
        """The latest cutoff passed to ``close_until``, in epoch microseconds."""
        return max(
            (int(name.split("_")[1]) for name in self.notes.names()),
            default=-MAX_TIME_MICROS,
        )

    @property
    def has_ended(self) -> bool:
        return self.told_until == MAX_TIME_MICROS


def to_clock_time(event_time: Column, like: StructField) -> Column:
    """Convert an event time to ``CLOCK_COLUMN``.

    Copies the metadata of ``like``, which Spark uses to identify a watermarked column.
    """
    return shift_timestamp(event_time, MAX_DURATION).alias(
        CLOCK_COLUMN, metadata=like.metadata
    )


def event_time(clock_time: Column) -> Column:
    """Convert a ``CLOCK_COLUMN`` value back to event time."""
    return shift_timestamp(clock_time, -MAX_DURATION)


def as_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
