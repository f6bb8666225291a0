"""Replay a stored table to streaming jobs in its original arrival order.

Batch boundaries determine which events are late, so they are derived from the row values alone,
independent of byte size, file layout or machine.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import floor_timestamp
from tallyhouse.operators.sequences import with_global_row_number
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.backlog import stream_parquet_folders


class Replay:
    """Replays ``df`` unchanged as a stream, batched by consecutive ranges of a non-null column."""

    def __init__(self, df: DataFrame, arrival_order: str) -> None:
        self.rows = df
        self.arrival_order = F.col(arrival_order)
        self.folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession))
        self.delivered = 0

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows.

        Files within a delivered batch are unordered, so only order-insensitive jobs may split it
        into micro-batches of ``batch_bytes`` each.
        """
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return stream_parquet_folders(
            self.folder / "inbox", self.rows.schema, **options
        )

    def deliver(self, condition: Column) -> None:
        """Deliver the rows matching ``condition`` as a single batch."""
        list(self.deliveries(1, condition))

    def deliveries(
        self, split_by: int | timedelta, condition: Column | None = None
    ) -> Iterator[None]:
        """Deliver rows matching ``condition`` (all by default) in batches, yielding after each.

        ``split_by`` is either a number of equal-sized batches or a ``received_at`` interval, where
        each interval's first row starts a new batch. All batches are written in one table scan.
        """
        df = self.rows if condition is None else self.rows.filter(condition)
        boundaries = self._starts(df, split_by)
        staging_dir = self.folder / f"cut_{self.delivered}"
        batched_df = df.withColumn("_part", self._part_among(boundaries))
        batched_df.write.parquet(staging_dir.path, partitionBy="_part")
        for name in (f"_part={n}" for n in range(len(boundaries) + 1)):
            self.delivered += 1
            if staging_dir.has(name):
                (staging_dir / name).move_to(
                    self.folder / "inbox" / str(self.delivered)
                )
            yield

    def _starts(self, df: DataFrame, split_by: int | timedelta) -> list:
        """Return the arrival-order lower bound of each batch after the first."""
        if split_by == 1:
            return []
        if isinstance(split_by, timedelta):
            order, batch = self.arrival_order, floor_timestamp(
                F.col("received_at"), split_by
            )
        else:
            df = with_global_row_number(
                df.select(self.arrival_order.alias("order")), ["order"]
            )
            order, batch = "order", F.floor(
                (F.col("position") - 1) * split_by / max(df.count(), 1)
            )
        return sorted(
            {start for _, start in df.groupBy(batch).agg(F.min(order)).collect()}
        )[1:]

    def _part_among(self, boundaries: Sequence, offset: int = 0) -> Column:
        if not boundaries:
            return F.lit(offset)
        mid = len(boundaries) // 2
        left = self._part_among(boundaries[:mid], offset)
        right = self._part_among(boundaries[mid + 1 :], offset + mid + 1)
        return F.when(self.arrival_order < boundaries[mid], left).otherwise(right)
