"""Stage a streaming job's backlog by event time so its windows can close incrementally.

Processing a backlog in file order would keep every historical window open until the end. Instead,
it is read once without opening any windows and staged in pre-aggregated form, partitioned by
event-time range. Ranges are then released to the job in order, each closing before the next.
"""

import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import to_micros, floor_timestamp
from tallyhouse.scratch import delete_owned_folders
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.windows import TIME

PHASE = "phase"
STAGING = "staging"
CLOSING = "closing"
DONE = ""
WAITING, RELEASED = "waiting", "released"

# Current paths of the directories staged by this process.
_STAGED_IN_PROCESS: set[str] = set()


@dataclass(frozen=True)
class BacklogBatch:
    """Consecutive event-time ranges ending at ``end_micros``, with their data in ``folders``."""

    end_micros: int
    rows: int
    folders: tuple[str, ...]


@dataclass(frozen=True)
class Backlog:
    """A job's staged events, partitioned into event-time ranges of duration ``length``."""

    folder: Folder
    length: timedelta

    @property
    def phase(self) -> str:
        return self.folder.read_note(PHASE) or DONE

    def enter(self, phase: str) -> None:
        """Persist the current phase. On ``DONE``, delete the data staged by this process."""
        self.folder.write_note(PHASE, phase)
        if phase == DONE:
            owned_paths = [
                path
                for path in [*_STAGED_IN_PROCESS]
                if path.startswith(f"{self.folder.path}/")
            ]
            delete_owned_folders(self.folder.spark, owned_paths)
            _STAGED_IN_PROCESS.difference_update(owned_paths)

    def stage(self, events: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch idempotently, skipping it if an earlier attempt succeeded."""
        target_dir = self.folder / WAITING / f"batch={batch_id}"
        if target_dir.names():
            return
        attempt_dir = self.folder / f"attempt_{uuid.uuid4().hex}"
        end = F.unix_micros(floor_timestamp(F.col(TIME), self.length)) + to_micros(
            self.length
        )
        partitioned_df = events.repartitionByRange(
            end, F.hash(*events.columns)
        ).withColumn("end", end)
        partitioned_df.write.parquet(attempt_dir.path, partitionBy="end")
        attempt_dir.move_to(target_dir)
        _STAGED_IN_PROCESS.add(target_dir.path)

    def turns(self) -> list[BacklogBatch]:
        """Batch pending ranges in order, merging small ones up to the largest range's row count."""
        (self.folder / WAITING).create()
        reader = self.folder.spark.read.schema(
            f"{TIME} timestamp, batch bigint, end bigint"
        )
        grouped = reader.parquet((self.folder / WAITING).path).groupBy("end")
        ranges = sorted(grouped.agg(F.count("*"), F.collect_set("batch")).collect())
        max_rows = max((num_rows for _, num_rows, _ in ranges), default=0)
        batches = []
        for end, num_rows, batch_ids in ranges:
            folders = tuple(f"batch={batch_id}/end={end}" for batch_id in batch_ids)
            if batches and batches[-1].rows + num_rows <= max_rows:
                previous = batches.pop()
                num_rows, folders = previous.rows + num_rows, previous.folders + folders
            batches.append(BacklogBatch(end, num_rows, folders))
        return batches

    def release(self, batch: BacklogBatch) -> None:
        """Move a batch into the job's input. Each directory is either waiting or released."""
        for name in batch.folders:
            target_dir = self.folder / RELEASED / uuid.uuid4().hex
            (self.folder / WAITING / name).move_to(target_dir)
            if (
                self.folder / WAITING / name.partition("/")[0]
            ).path in _STAGED_IN_PROCESS:
                _STAGED_IN_PROCESS.add(target_dir.path)

    def released(self, schema: StructType) -> DataFrame:
        """Return the released events as a streaming DataFrame."""
        return stream_parquet_folders(self.folder / RELEASED, schema)


def stream_parquet_folders(
    source_dir: Folder, schema: StructType, **options: object
) -> DataFrame:
    """Stream the Parquet directories moved into ``source_dir``, regardless of file age."""
    source_dir.create()
    reader = source_dir.spark.readStream.schema(schema).options(**options)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        source_dir.path
    )
