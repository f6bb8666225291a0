"""Append-only streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.compaction import compact
from tallyhouse.sources.database import Database
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.run import StreamRun

# Table metadata keys: the writing stream's ID, the last committed batch ID and the append count.
STREAM = "stream"
LAST_BATCH = "last_batch"
APPENDS = "appends"
COMPACT_EVERY = 100

# Appends a micro-batch idempotently, skipping batch IDs that have already been written.
type BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class WarehouseSink:
    """A sink that appends to warehouse tables.

    A versioned table commits each batch together with its ID, which outlives the batch's files.
    It is therefore safe to compact at any time, and is compacted every ``compact_every`` appends.
    Other tables use Spark's file sink log, and readers see only the files committed to it.
    """

    warehouse: Warehouse
    compact_every: int = COMPACT_EVERY

    def append(self, run: StreamRun, table: Table, df: DataFrame) -> StreamingQuery:
        """Start or resume appending ``df`` to the table, creating the table if needed."""
        if table.versioned:
            writer = df.writeStream.foreachBatch(self.batch_writer(run, table))
            return run.start(table.name, writer)
        self.warehouse.create(table)
        writer = table.conform(df).writeStream.partitionBy(*table.partition_by)
        path = self.warehouse.folder(table).path
        return run.start_to_folder(table.name, writer.format("parquet"), path)

    def batch_writer(self, run: StreamRun, table: Table) -> BatchWriter:
        """Create a versioned table if needed and return a batch writer for the job named after it.

        Raises ValueError if the table was written from a different checkpoint, because the new
        batches would be mistaken for already committed ones.
        """
        stored_stream_id = self.warehouse.versions(table).current().notes.get(STREAM)
        if stored_stream_id not in (None, run.stream_id(table.name)):
            raise ValueError(
                f"{table.name} was not written from {run.checkpoints.path}"
            )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.warehouse.revising(table) as revision:
                metadata = revision.notes
                if batch_id <= int(metadata.get(LAST_BATCH, -1)):
                    return
                revision.add(batch_df)
                appends = int(metadata.get(APPENDS, 0)) + 1
                stream_id = run.stream_id(table.name)
                metadata |= {
                    STREAM: stream_id,
                    LAST_BATCH: str(batch_id),
                    APPENDS: str(appends),
                }
            if self.compact_every and appends % self.compact_every == 0:
                compact(self.warehouse, table)

        return append_batch


@dataclass(frozen=True)
class DatabaseSink:
    """A sink that appends to tables in a relational database."""

    database: Database

    def append(self, run: StreamRun, table: Table, df: DataFrame) -> StreamingQuery:
        """Start or resume appending ``df`` to the table, creating the table if needed."""
        return run.start(
            table.name, df.writeStream.foreachBatch(self.batch_writer(run, table))
        )

    def batch_writer(self, run: StreamRun, table: Table) -> BatchWriter:
        """Create the table if needed and return a batch writer for the job named after it."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.database.append_once(
                table, batch_df, UUID(run.stream_id(table.name)), batch_id
            )

        self.database.prepare(table)
        return append_batch


type Sink = WarehouseSink | DatabaseSink
