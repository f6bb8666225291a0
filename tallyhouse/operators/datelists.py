"""Date list tables, which store a sorted array of active dates for each key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import event_day
from tallyhouse.operators.balancing import Workload, estimate_sort_bytes
from tallyhouse.operators.joins import join_as_structs, split_by_bloom_filter, upsert

DAYS_PER_TASK = 16
DATE_BYTES = 4
# Size allowance for columns derived from a date list before writing, such as lifecycle states.
DERIVED_BYTES = 96


@dataclass(frozen=True)
class DateList:
    """A date list table definition: ``keys``, the ``dates`` array and the snapshot ``date``.

    The input, ``events``, has the key columns and an ``event_time`` or an ``event_date``.
    """

    keys: tuple[str, ...]
    dates: str
    newest_first: bool = False

    def active_days(self, events: DataFrame, through: date) -> DataFrame:
        """Return the distinct non-null key and ``date`` combinations up to ``through``.

        Events are partially deduplicated before the shuffle, and even a hot key ends up with only
        one row per day. This makes per-key windows and arrays over the result safe from skew.
        """
        event_dates = events.select(*self.keys, event_day(events).alias("date"))
        return event_dates.filter(
            all_not_null(*self.keys) & (F.col("date") <= through)
        ).distinct()

    def snapshot(self, events: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for ``day`` from all events up to and including it."""
        return (
            self.active_days(events, day)
            .groupBy(*self.keys)
            .agg(self._ordered(F.collect_list("date")).alias(self.dates))
            .withColumn("date", F.lit(day))
        )

    def backfill(self, events: DataFrame, through: date) -> DataFrame:
        """Build all snapshots from each key's first active day to ``through``."""
        return self.history(self.snapshot(events, through))

    def history(self, snapshot: DataFrame) -> DataFrame:
        """Return ``snapshot`` and all earlier snapshots, with only a few dates per partition.

        Each key is shuffled once per chunk of ``DAYS_PER_TASK`` dates and only then exploded to a
        row per date. The result can therefore be written partitioned by date without producing a
        file for every task and date. Tasks are sized by their estimated output, which requires an
        extra scan of ``snapshot``.
        """
        start = F.array_min(self.dates)
        end = F.col("date")
        offset = F.col("_run")
        chunk_offsets = F.sequence(
            F.lit(0), F.datediff(end, start), F.lit(DAYS_PER_TASK)
        )
        days = F.sequence(
            F.greatest(start, end - offset - (DAYS_PER_TASK - 1)), end - offset
        )
        row_bytes = (
            estimate_sort_bytes(snapshot.schema)
            + DATE_BYTES * F.size(self.dates)
            + DERIVED_BYTES
        )
        chunks = snapshot.withColumn("_run", F.explode(chunk_offsets))
        workload = Workload.measure(chunks, "_run", F.size(days) * row_bytes)
        return self._as_of_each(workload.dealt(self.keys), days)

    def step(self, previous: DataFrame, events: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for ``day`` by upserting its activity into the previous snapshot."""
        updates = (
            events.filter(all_not_null(*self.keys) & (event_day(events) == day))
            .select(*self.keys)
            .distinct()
            .withColumn(self.dates, F.array(F.lit(day)))
        )
        existing = previous.select(*self.keys, self.dates)
        concat_dates = (
            (lambda old, new: F.concat(new, old)) if self.newest_first else F.concat
        )
        merged = upsert(
            existing, updates, self.keys, on_conflict={self.dates: concat_dates}
        )
        return merged.withColumn("date", F.lit(day))

    def rewind(self, snapshot: DataFrame, day: date) -> DataFrame:
        """Reconstruct the snapshot for ``day`` from a later snapshot."""
        dates_as_of = F.filter(self.dates, lambda d: d <= day)
        existing = snapshot.filter(F.array_min(self.dates) <= day)
        return existing.withColumns({self.dates: dates_as_of, "date": F.lit(day)})

    def restate(
        self, snapshots: DataFrame, late_snapshot: DataFrame, days: Sequence[date]
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a materialised snapshot of late events into the ``snapshots`` for ``days``.

        Returns two DataFrames. The first has the rows that may match a late key, each with a
        ``restatement`` status of added, changed or unchanged. The second has all other rows,
        which are not shuffled.
        """
        candidates, unaffected = split_by_bloom_filter(
            snapshots, late_snapshot, self.keys
        )
        updates = self._as_of_each(late_snapshot, F.lit(list(days)))
        old = F.col("_old")[self.dates]
        new = F.col("_new")[self.dates]
        merged = F.coalesce(self._ordered(F.array_union(old, new)), old, new)
        status = (
            F.when(old.isNull(), "added")
            .when(old == merged, "unchanged")
            .otherwise("changed")
        )
        joined = join_as_structs(
            [*self.keys, "date"], "full", _old=candidates, _new=updates
        )
        restated_cols = (merged.alias(self.dates), "date", status.alias("restatement"))
        return joined.select(*self.keys, *restated_cols), unaffected

    def _as_of_each(self, snapshot: DataFrame, days: Column) -> DataFrame:
        dates_as_of = F.filter(self.dates, lambda d: d <= F.col("date")).alias(
            self.dates
        )
        exploded = snapshot.withColumn("date", F.explode(days))
        existing = exploded.filter(F.array_min(self.dates) <= F.col("date"))
        return existing.select(*self.keys, dates_as_of, "date")

    def _ordered(self, dates: Column) -> Column:
        return F.sort_array(dates, asc=not self.newest_first)


def aggregate_to_map(
    df: DataFrame, keys: Sequence[str], category_col: str, value_col: str
) -> DataFrame:
    """Aggregate one row per key and category into one row per key, with ``value_col`` as a map.

    Intended for low-cardinality categories, such as browsers. Categories must not be null.
    """
    entries = F.sort_array(F.collect_list(F.struct(category_col, value_col)))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias(value_col))
