"""Cumulative dimensions: each period's snapshot contains every entity's full history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.calendars import forward_fill
from tallyhouse.operators.joins import join_as_structs


@dataclass(frozen=True)
class CumulativeDimension:
    """A cumulative table definition with equivalent incremental, snapshot and backfill builds.

    The input, ``activity``, has one row per entity and active period. Its ``history`` column is
    an array of that period's entries, e.g. one for a season's averages or many for a year's
    films. A snapshot has the same columns, with all entries to date in ``history``, and adds
    ``is_active``. If ``idle`` is set, that column counts the periods since the entity was last
    active.

    Columns listed in ``latest`` take their most recent non-null value, and those in ``earliest``
    keep their first non-null value.
    """

    key: str
    period: str
    history: str
    latest: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()
    idle: str | None = None

    @property
    def _idle(self) -> list[str]:
        return [self.idle] if self.idle else []

    def step(self, previous: DataFrame, activity: DataFrame, period: int) -> DataFrame:
        """Build the snapshot for ``period`` by merging its activity into the previous snapshot."""
        old, new = F.col("_old"), F.col("_new")
        current = activity.filter(F.col(self.period) == period)
        old_entries = old[self.history]
        new_entries = new[self.history]
        return join_as_structs([self.key], "full", _old=previous, _new=current).select(
            self.key,
            *(F.coalesce(new[name], old[name]).alias(name) for name in self.latest),
            *(F.coalesce(old[name], new[name]).alias(name) for name in self.earliest),
            F.coalesce(
                F.concat(old_entries, new_entries), old_entries, new_entries
            ).alias(self.history),
            *(
                F.when(new.isNull(), old[name] + 1).otherwise(0).alias(name)
                for name in self._idle
            ),
            new.isNotNull().alias("is_active"),
            F.lit(period).alias(self.period),
        )

    def snapshot(self, activity: DataFrame, period: int) -> DataFrame:
        """Build a single snapshot for ``period`` from all activity up to and including it."""
        row_period = F.col(self.period)
        sorted_periods = F.sort_array(
            F.collect_list(F.struct(row_period, self.history))
        )

        def aggregate_non_null(agg_func: Callable[..., Column], name: str) -> Column:
            return agg_func(name, F.when(F.isnotnull(name), row_period)).alias(name)

        return (
            activity.filter(row_period <= period)
            .groupBy(self.key)
            .agg(
                *(aggregate_non_null(F.max_by, name) for name in self.latest),
                *(aggregate_non_null(F.min_by, name) for name in self.earliest),
                F.flatten(sorted_periods[self.history]).alias(self.history),
                *((period - F.max(row_period)).alias(name) for name in self._idle),
                (F.max(row_period) == period).alias("is_active"),
            )
            .withColumn(self.period, F.lit(period))
        )

    def backfill(self, activity: DataFrame, through: int) -> DataFrame:
        """Build all snapshots from each entity's first period to ``through`` in one shuffle."""
        window = Window.partitionBy(self.key).orderBy(self.period)
        cumulative = activity.select(
            self.key,
            *(
                F.last(name, ignorenulls=True).over(window).alias(name)
                for name in self.latest
            ),
            *(
                F.first(name, ignorenulls=True).over(window).alias(name)
                for name in self.earliest
            ),
            F.flatten(F.collect_list(self.history).over(window)).alias(self.history),
            self.period,
        )
        snapshots = forward_fill(cumulative, [self.key], self.period, through)
        idle_cols = (F.col("idle_periods").alias(name) for name in self._idle)
        return snapshots.select(
            *cumulative.columns[:-1], *idle_cols, "is_active", self.period
        )

    def entries(self, snapshot: DataFrame) -> DataFrame:
        """Explode a snapshot's history arrays into one row per entry."""
        return snapshot.select(self.key, F.inline(self.history))

    def latest_to_first(self, field: str) -> Column:
        """Return the ratio of ``field`` in the latest history entry to the first (no shuffle)."""
        latest, first = (
            F.try_element_at(self.history, F.lit(n))[field] for n in (-1, 1)
        )
        return safe_divide(latest, first)
