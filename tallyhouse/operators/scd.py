"""Type 2 slowly changing dimensions (SCD): one row per version of an entity's tracked values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_as_structs


@dataclass(frozen=True)
class Type2History:
    """Spec for an SCD Type 2 history table. ``start`` and ``end`` are inclusive periods.

    Snapshots have one row per ``key`` and ``period``. The ``tracked`` columns are compared with
    null-safe equality, so a change to or from null starts a new version.
    """

    key: str
    period: str
    tracked: tuple[str, ...]
    start: str
    end: str

    def backfill(
        self, snapshots: DataFrame, *, split_on_gap: bool = False
    ) -> DataFrame:
        """Build the full history with one shuffle and one sort.

        A version spans periods in which its key has no row, unless ``split_on_gap`` is set.
        """
        period = F.col(self.period)
        window = Window.partitionBy(self.key).orderBy(period)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        values = F.struct(*self.tracked)
        prev_period = F.lag(period).over(window)
        is_start = ~values.eqNullSafe(F.lag(values).over(window))
        if split_on_gap:
            is_start |= prev_period < period - 1
        version_starts = snapshots.withColumns(
            {
                "_opens": is_start,
                "_before": prev_period,
                "_final": F.max(period).over(full_window),
            }
        ).filter("_opens")
        end = F.coalesce(F.lead("_before").over(window), "_final")
        return version_starts.select(
            self.key, *self.tracked, period.alias(self.start), end.alias(self.end)
        )

    def step(self, history: DataFrame, snapshot: DataFrame, period: int) -> DataFrame:
        """Merge the snapshot for ``period`` into the history as of the previous period.

        Closed rows pass through without a shuffle. A key missing from the snapshot keeps its rows
        unchanged, and starts a new version when it reappears.
        """
        history = history.select(self.key, *self.tracked, self.start, self.end)
        snapshot = snapshot.select(self.key, *self.tracked)
        is_open = F.col(self.end) == period - 1
        old = F.col("_old")
        new = F.col("_new")
        current = F.lit(period)

        def build_version(source: Column, start: Column, end: Column) -> Column:
            values = (source[name].alias(name) for name in self.tracked)
            row = F.struct(*values, start.alias(self.start), end.alias(self.end))
            return F.when(source.isNotNull(), row)

        is_unchanged = build_version(old, current, current) == build_version(
            new, current, current
        )
        extended = F.array(build_version(old, old[self.start], current))
        old_and_new = F.array(
            build_version(old, old[self.start], old[self.end]),
            build_version(new, current, current),
        )
        versions = F.when(is_unchanged, extended).otherwise(
            F.array_compact(old_and_new)
        )
        joined = join_as_structs(
            [self.key], "full", _old=history.filter(is_open), _new=snapshot
        )
        return history.filter(~is_open).unionByName(
            joined.select(self.key, F.inline(versions))
        )

    def as_of(self, facts: DataFrame, history: DataFrame, period: str) -> DataFrame:
        """Add the tracked values as of each fact's ``period``, or nulls if no version was valid.

        History is first exploded to one row per period. This makes the point-in-time lookup an
        equi-join, where a fact is compared with one history row instead of all its key's versions.
        """
        history_by_period = history.select(
            self.key,
            F.explode(F.sequence(self.start, self.end)).alias(period),
            *self.tracked
        )
        return facts.join(history_by_period, [self.key, period], "left")
