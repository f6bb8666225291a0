"""Streaming event-time tumbling and session windows. Each is emitted once, after it closes.

Input rows contain the grouping keys, ``TIME``, and ``WEIGHT``, the number of events they represent.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_micros, shift_timestamp, floor_timestamp
from tallyhouse.streaming.clock import (
    CLOCK_COLUMN,
    to_clock_time,
    as_interval,
    event_time,
)

TIME, WEIGHT = "event_timestamp", "weight"


@dataclass(frozen=True)
class TumblingWindows:
    """Contiguous, non-overlapping windows whose length divides a day evenly.

    If ``once_per`` is set, events are deduplicated on that column and their timestamp.
    """

    keys: tuple[str, ...]
    length: timedelta
    once_per: str | None = None

    def __post_init__(self) -> None:
        _require_divides_day(self.length)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.once_per) if self.once_per else self.keys

    def deadline(self) -> Column:
        """Return the watermark at or beyond which an event is considered late."""
        return F.col(TIME) if self.once_per else _slot_end(self.length)

    def condensed(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into the fewest rows that produce the same windows."""
        event_time = (
            F.col(TIME) if self.once_per else floor_timestamp(F.col(TIME), self.length)
        )
        return events.groupBy(*self.columns, event_time.alias(TIME)).agg(
            F.sum(WEIGHT).alias(WEIGHT)
        )

    def closed(self, events: DataFrame) -> DataFrame:
        """Aggregate watermarked events into ``num_events`` per ``window_start`` and key."""
        if self.once_per:
            events = events.dropDuplicates([self.once_per, CLOCK_COLUMN]).withColumn(
                WEIGHT, F.lit(1)
            )
        windows = events.groupBy(
            F.window(CLOCK_COLUMN, as_interval(self.length)), *self.keys
        )
        start = event_time(F.col("window.start")).alias("window_start")
        return (
            windows.agg(F.sum(WEIGHT).alias("num_events"))
            .select(start, "*")
            .drop("window")
        )


@dataclass(frozen=True)
class SessionWindows:
    """Per-key sessions in which consecutive events are at most ``gap`` apart.

    Events with the same key and time ``slot`` always share a session, so they are pre-aggregated
    into one row. Spark does this map-side, before the shuffle, even for hot keys. An event is late
    once its slot has closed, and a session is emitted only after the slot in which it ends closes.
    An accepted event can therefore never belong to a session that has already been written.
    """

    keys: tuple[str, ...]
    gap: timedelta
    slot: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        _require_divides_day(self.slot)
        if self.slot > self.gap:
            raise ValueError(f"A slot of {self.slot} could hold two sessions")

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys

    def deadline(self) -> Column:
        """Return the watermark at or beyond which an event is considered late."""
        return _slot_end(self.slot)

    def condensed(self, events: DataFrame) -> DataFrame:
        """Reduce each slot to its first and last events, with the total weight on the first."""
        slots = self._slots(events, floor_timestamp(F.col(TIME), self.slot))
        endpoints = slots.withColumn(
            TIME, F.explode(F.array_distinct(F.array("first", "last")))
        )
        weight = F.when(F.col(TIME) == F.col("first"), F.col(WEIGHT)).otherwise(0)
        return endpoints.select(*self.keys, TIME, weight.alias(WEIGHT))

    def closed(self, events: DataFrame) -> DataFrame:
        """Sessionize watermarked events into ``session_start``, ``session_end`` and ``num_events``."""
        slots = self._slots(events, F.window(CLOCK_COLUMN, as_interval(self.slot)))
        duration_micros = (
            F.unix_micros("last") - F.unix_micros("first") + to_micros(self.gap)
        )
        duration_seconds = (duration_micros.cast("decimal(18)") / 1_000_000).alias(
            "seconds"
        )
        shifted_start = to_clock_time(
            shift_timestamp(F.col("first"), self.slot), like=events.schema[CLOCK_COLUMN]
        )
        start, end = (
            shift_timestamp(
                event_time(F.col("session_window")[bound]), -self.slot
            ).alias(f"session_{bound}")
            for bound in ("start", "end")
        )
        return (
            slots.select(*self.keys, WEIGHT, duration_seconds, shifted_start)
            .groupBy(
                F.session_window(CLOCK_COLUMN, F.make_interval(secs="seconds")),
                *self.keys,
            )
            .agg(F.sum(WEIGHT).alias("num_events"))
            .select(*self.keys, start, end, "num_events")
        )

    def _slots(self, events: DataFrame, slot: Column) -> DataFrame:
        return events.groupBy(slot, *self.keys).agg(
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
            F.sum(WEIGHT).alias(WEIGHT),
        )


type Windows = TumblingWindows | SessionWindows


def _slot_end(duration: timedelta) -> Column:
    return shift_timestamp(floor_timestamp(F.col(TIME), duration), duration)


def _require_divides_day(duration: timedelta) -> None:
    if timedelta(days=1) % duration:
        raise ValueError(f"Windows of {duration} do not divide a day")
