"""Versioned tables with atomic commits, for both library and SQL readers.

Data files are immutable. Each write goes to new folders of the Parquet table ``NAME_writes``, which
is additionally partitioned by ``write_id``. ``NAME`` is a view over the active folders, so a single
``ALTER VIEW`` commits a change to any number of partitions, and a run that stops before the commit
has no visible effect. Partition pruning and bucketing work through the view.

A manifest of the active folders is also saved next to the table, for sessions without a metastore.

A folder outside the current version is retired. The process that wrote it deletes it after a grace
period for in-flight queries. Folders from earlier runs are only listed by ``retired``, not deleted.
"""

import json
import threading
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Merge, split_by_bloom_filter, upsert
from tallyhouse.scratch import delete_owned_folders, staged
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import Table, quoted

WRITE_ID = "write_id"
PENDING = "pending"
# Spark's placeholder for a null partition value in folder names.
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
GRACE_SECONDS = 60 * 60

# Partition column values, compared as strings.
type Partition = tuple[object, ...]

# Per-table state: a lock that serializes this process's threads, and the folders written by this
# process, each mapped to the time it was last active.
_LOCKS = {}
_WRITTEN: dict[str, dict[str, float]] = {}


@dataclass(frozen=True)
class Version:
    """A table version: its active ``folders`` and the metadata ``notes`` committed with them."""

    number: int = 0
    name: str = "v0_empty"
    folders: Sequence[str] = ()
    notes: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table under a warehouse's ``root``. The backing ``writes`` table must exist."""

    table: Table
    root: Folder
    view: str
    writes: str

    @property
    def folder(self) -> Folder:
        return self.root / self.table.name

    def current(self) -> Version:
        """Return the committed version, updating the view or the manifest if either is stale."""
        with self._lock:
            if not self._records.read_record():
                if self.folder.names():
                    raise ValueError(
                        f"{self.folder.path} holds files, but no list of them"
                    )
                self._save(Version())
            saved = Version(**self._records.read_record())
            view_ddl = self._definition()
            if f"AS {saved.name} " in view_ddl:
                return saved
            pending = Version(**self._records.read_json(PENDING))
            if pending.number > saved.number and f"AS {pending.name} " in view_ddl:
                self._save(pending)
                return pending
            if saved.folders:
                self.root.spark.catalog.recoverPartitions(self.writes)
            self._show(saved, "ALTER" if view_ddl else "CREATE")
            return saved

    @contextmanager
    def revising(
        self, prepare: Callable[[DataFrame], DataFrame]
    ) -> Iterator["Revision"]:
        """Yield a revision and commit it on exit, unless the block fails or makes no changes."""
        with self._lock:
            base = self.current()
            revision = Revision(
                self, prepare, base.number + 1, {*base.folders}, {**base.notes}
            )
            yield revision
            if (revision.folders, revision.notes) == ({*base.folders}, base.notes):
                return
            if self._records.read_record()["name"] != base.name:
                raise RuntimeError(
                    f"Another job has changed {self.table.name} meanwhile"
                )
            number = revision.number
            folders = sorted(revision.folders)
            version = Version(
                number, _generate_version_name(number), folders, revision.notes
            )
            self._records.write_note(PENDING, json.dumps(asdict(version)))
            self._show(version, "ALTER")
            self._save(version)
            self._written.update(
                dict.fromkeys(self._written.keys() & base.folders, time.time())
            )
            self._discard(version, GRACE_SECONDS)

    def rows(self, folders: Collection[str]) -> DataFrame:
        """Return the rows stored in ``folders``."""
        stored_df = self.root.spark.table(self.writes).filter(self._among(folders))
        return stored_df.select(*self.table.schema.names)

    def row_counts(self, folders: Collection[str]) -> dict[str, int]:
        """Return the row count of each folder without reading any data columns."""
        stored_df = self.root.spark.table(self.writes).filter(self._among(folders))
        counts_df = stored_df.groupBy(*self.table.partition_by, WRITE_ID).agg(
            F.count("*").alias("_rows")
        )
        counts = dict(counts_df.selectExpr(self._folder_values, "_rows").collect())
        return {
            folder: counts.get("/".join(_parse_partition_values(folder)), 0)
            for folder in folders
        }

    def write(self, df: DataFrame, number: int) -> set[str]:
        """Write schema-conforming rows to new, uncommitted folders and return those folders."""
        spark = self.root.spark
        table = self.table
        write_id = _generate_version_name(number)
        df = df.withColumn(WRITE_ID, F.lit(write_id)).select(
            *spark.table(self.writes).columns
        )
        if table.sort_by:
            # Spark would optimize away a constant sort key, then sort by partition columns only.
            df = df.withColumn(WRITE_ID, F.when(F.spark_partition_id() >= 0, write_id))
            df = df.sortWithinPartitions(*table.partition_by, WRITE_ID, *table.sort_by)
        df.write.insertInto(self.writes)
        partitions_df = spark.sql(
            f"SHOW PARTITIONS {self.writes} PARTITION ({WRITE_ID} = '{write_id}')"
        )
        folders = {folder for (folder,) in partitions_df.collect()}
        self._written.update(dict.fromkeys(folders, 0.0))
        return folders

    def discard_retired(self) -> list[str]:
        """Delete this process's retired folders immediately and return the paths of the rest."""
        with self._lock:
            self._discard(self.current(), 0)
            return self.retired()

    def retired(self) -> list[str]:
        """Return the paths of all unreferenced folders, including those from aborted writes."""
        written = self.folder.matching(
            "*/" * len(self.table.partition_by) + f"{WRITE_ID}=*"
        )
        unused = written.union(self.folder.matching("_temporary")) - {
            *self.current().folders
        }
        return [(self.folder / folder).path for folder in sorted(unused)]

    @property
    def _records(self) -> Folder:
        return self.root / f"_{self.table.name}.versions"

    @property
    def _lock(self) -> threading.RLock:
        return _LOCKS.setdefault(self.folder.path, threading.RLock())

    @property
    def _written(self) -> dict[str, float]:
        return _WRITTEN.setdefault(self.folder.path, {})

    def _save(self, version: Version) -> None:
        self._records.write_record(version.number, asdict(version))

    def _show(self, version: Version, command: str) -> None:
        columns = ", ".join(f"`{name}`" for name in self.table.schema.names)
        self.root.spark.sql(
            f"{command} VIEW {self.view} AS SELECT {columns} FROM {self.writes} AS {version.name}"
            f" WHERE {self._among(version.folders)}"
        )

    def _definition(self) -> str:
        spark = self.root.spark
        exists = spark.catalog.tableExists(self.view)
        return (
            spark.sql(f"SHOW CREATE TABLE {self.view}").collect()[0][0]
            if exists
            else ""
        )

    @property
    def _folder_values(self) -> str:
        exprs = (
            f"nvl(string(`{name}`), '{NULL_VALUE}')" for name in self.table.partition_by
        )
        return f"concat_ws('/', {', '.join([*exprs, WRITE_ID])})"

    def _among(self, folders: Collection[str]) -> str:
        in_list = ", ".join(
            quoted("/".join(_parse_partition_values(folder))) for folder in folders
        )
        return f"{self._folder_values} IN ({in_list or quoted('')})"

    def _discard(self, version: Version, grace_seconds: float) -> None:
        retired = self._written.keys() - version.folders
        expired = [
            folder
            for folder in retired
            if self._written[folder] <= time.time() - grace_seconds
        ]
        if not expired:
            return
        columns = [*self.table.partition_by, WRITE_ID]
        specs = (
            map(
                "`{}` = {}".format,
                columns,
                map(quoted, _parse_partition_values(folder)),
            )
            for folder in expired
        )
        partition_clauses = ", ".join(
            f"PARTITION ({', '.join(spec)})" for spec in specs
        )
        self.root.spark.sql(
            f"ALTER TABLE {self.writes} DROP IF EXISTS {partition_clauses}"
        )
        delete_owned_folders(
            self.root.spark, [(self.folder / folder).path for folder in expired]
        )
        for folder in expired:
            del self._written[folder]


@dataclass
class Revision:
    """The uncommitted next version of a table."""

    versions: VersionedTable
    prepare: Callable[[DataFrame], DataFrame]
    number: int
    folders: set[str]
    notes: dict[str, str]

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions, with their values as strings."""
        return set(map(partition_of, self.folders))

    def take(self, partitions: Iterable[Partition]) -> DataFrame:
        """Remove ``partitions`` from this revision and return their rows."""
        selected = {
            tuple(None if v is None else str(v) for v in values)
            for values in partitions
        }
        return self.take_folders(
            {f for f in self.folders if partition_of(f) in selected}
        )

    def take_folders(self, folders: Collection[str]) -> DataFrame:
        """Remove ``folders`` from this revision and return their rows."""
        self.folders.difference_update(folders)
        return self.versions.rows(folders)

    def put_back(self, df: DataFrame) -> None:
        """Write back rows that came from this table and therefore need no validation."""
        self.folders |= self.versions.write(df, self.number)

    def add(self, df: DataFrame) -> None:
        """Append new rows. The table's rules are checked on the new rows only."""
        self.put_back(self.prepare(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_folders = self.versions.write(self.prepare(df), self.number)
        self.take(map(partition_of, new_folders))
        self.folders |= new_folders

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        on_conflict: Mapping[str, Merge],
    ) -> None:
        """Insert new keys and update existing ones. ``keys`` must include the partition columns.

        Only affected partitions are rewritten, and only rows that may match a change are shuffled.
        """
        table = self.versions.table
        if not {*table.partition_by} <= {*keys}:
            raise ValueError(
                f"The keys of {table.name} must include {table.partition_by}"
            )
        with staged(self.prepare(changes_df)) as staged_df:
            affected_partitions = (
                staged_df.select(*table.partition_by).distinct().collect()
            )
            candidate_df, unmatched_df = split_by_bloom_filter(
                self.take(affected_partitions), staged_df, keys
            )
            self.put_back(
                upsert(candidate_df, staged_df, keys, on_conflict).unionByName(
                    unmatched_df
                )
            )


def partition_of(folder: str) -> Partition:
    """Return the partition that a folder belongs to, with its values as strings."""
    return tuple(
        None if value == NULL_VALUE else value
        for value in _parse_partition_values(folder)[:-1]
    )


def _parse_partition_values(folder: str) -> list[str]:
    return [unquote(part.partition("=")[2]) for part in folder.split("/")]


def _generate_version_name(number: int) -> str:
    return f"v{number}_{uuid.uuid4().hex[:12]}"
