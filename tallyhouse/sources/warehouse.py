"""Warehouse tables, stored as Parquet directories and registered in a Spark database."""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField

from tallyhouse.operators.calendars import Period
from tallyhouse.operators.joins import Merge, union_by_name
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import Table, quoted
from tallyhouse.sources.versions import (
    NULL_VALUE,
    WRITE_ID,
    Partition,
    Revision,
    VersionedTable,
)

DEFAULT_DATABASE = "tallyhouse"
ROOT_MARKER = "_WAREHOUSE"
COMPLETE_MARKER = "_COMPLETE"
SEEDED = "seeded"
FILE_SYSTEM_THREADS = 8
BUCKET_ID_PATTERN = r"_(\d+)\.[^/]*$"

ERASED_USERS = Table("erased_users", "user_id bigint", versioned=True)

type PartitionValue = int | date | str


class MissingPartitionError(LookupError):
    """Raised when a required partition is missing or not fully loaded."""


class Warehouse:
    """Manages the tables stored under ``root`` and exposed to SQL through ``database``.

    The file system is the source of truth, so a new session can reopen the same root with or
    without a metastore. Every write creates its table if needed. Because loads overwrite tables,
    a root or database that does not belong to this warehouse is rejected.

    ``snapshot_buckets`` sets the bucket count for daily user snapshots and is fixed when the root
    is initialized. With bucketing, a daily load shuffles only that day's rows, not the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        snapshot_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).uri())
        self.database = database
        if not self.root.has(ROOT_MARKER):
            if self.root.names():
                raise ValueError(f"{root} is neither empty nor a warehouse")
            self.root.write_note(
                ROOT_MARKER, json.dumps({"snapshot_buckets": snapshot_buckets})
            )
        self.snapshot_buckets = json.loads(self.root.read_note(ROOT_MARKER))[
            "snapshot_buckets"
        ]
        if snapshot_buckets not in (None, self.snapshot_buckets):
            raise ValueError(
                f"{root} was set up with {self.snapshot_buckets} snapshot buckets"
            )
        location = self.root.path
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quoted(location)}"
        )
        catalog_location = unquote(
            spark.catalog.getDatabase(f"`{database}`").locationUri
        )
        if Folder(spark, catalog_location).uri() != location:
            raise ValueError(f"The database {database} exists, but not at {root}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        root = new_scratch_path(spark)
        return cls(spark, root, database=root.rpartition("/")[2])

    def folder(self, table: Table) -> Folder:
        """Return the table's data directory."""
        return self.root / table.name

    def sql_name(self, table: Table) -> str:
        """Return the table's fully qualified SQL name."""
        return f"`{self.database}`.`{table.name}`"

    def create(self, table: Table, *, replace: bool = False) -> None:
        """Register the table in the catalog. ``replace`` drops any existing definition first."""
        name = self._stored_name(table)
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        elif self.spark.catalog.tableExists(name):
            return
        columns = table.columns
        partition_by = table.partition_by
        clauses = ["USING parquet"]
        if table.versioned:
            columns = f"{columns}, {WRITE_ID} string"
            partition_by = (*partition_by, WRITE_ID)
        elif not table.buckets:
            # insertInto uses the table's partition overwrite mode and ignores the writer option.
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
        else:
            clauses.append("OPTIONS (partitionOverwriteMode 'static')")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
        if table.buckets:
            self._record_buckets(table, replace)
        if num_buckets := self.buckets(table):
            key = ", ".join(table.bucket_by)
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
            )
        folder = self.folder(table)
        folder.create()
        clauses.append(f"LOCATION {quoted(folder.path)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) {' '.join(clauses)}"
        )
        if folder.names():
            self._refresh(table)

    def versions(self, table: Table) -> VersionedTable:
        """Return a handle to a versioned table's data directories and metadata."""
        if not table.versioned:
            raise ValueError(f"{table.name} is not versioned")
        self.create(table)
        return VersionedTable(
            table, self.root, self.sql_name(table), self._stored_name(table)
        )

    def revising(self, table: Table) -> AbstractContextManager[Revision]:
        """Return a context manager that commits changes to a versioned table atomically."""

        def prepare_for_write(df: DataFrame) -> DataFrame:
            df = table.conform(df)
            return self.without_erased(df) if table.personal else df

        return self.versions(table).revising(prepare_for_write)

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``user_id`` has an erasure request."""
        if not self.root.has(ERASED_USERS.name):
            return df
        erased_id = (
            F.col("user_id").cast(df.schema["user_id"].dataType).alias("_erased")
        )
        erased_df = self.read(ERASED_USERS).select(erased_id)
        return df.join(erased_df, F.col("user_id") == F.col("_erased"), "left_anti")

    def read(self, table: Table, *, by_bucket: bool = True) -> DataFrame:
        """Read the whole table. With ``by_bucket=False``, its bucketing metadata is ignored."""
        if table.versioned:
            versions = self.versions(table)
            return versions.rows(versions.current().folders)
        self.create(table)
        if self.buckets(table) and by_bucket:
            return self.spark.table(self.sql_name(table)).select(*table.schema.names)
        return self._scan(table, self.folder(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Table constraints are validated within the new rows only."""
        self._write(table, df, "append")

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        if self.buckets(table) and not table.buckets:
            raise ValueError(f"{table.name} can only be overwritten by partition")
        self._write(table, df, "overwrite")
        return self.read(table)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the new files and commits them once the job succeeds, so a failed job leaves
        the table unchanged. For unversioned tables, an interrupted commit requires a rerun, and
        ``df`` should not be derived from the partitions it overwrites.
        """
        if table.buckets or not table.partition_by:
            raise ValueError(f"{table.name} can only be overwritten as a whole")
        self._write(table, df, "overwrite", partition_mode="dynamic")

    def rewrite_partitions(
        self,
        table: Table,
        partitions: Iterable[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite partitions of a versioned table by applying ``transform`` to their rows."""
        with self.revising(table) as revision:
            revision.add(self.in_buckets(table, transform(revision.take(partitions))))

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        keys: Sequence[str],
        on_conflict: Mapping[str, Merge],
    ) -> None:
        """Upsert rows into a versioned table, with the same semantics as ``joins.upsert``."""
        with self.revising(table) as revision:
            revision.upsert(updates_df, keys, on_conflict)

    def load_partitions(
        self,
        table: Table,
        values: Iterable[PartitionValue],
        df: DataFrame,
        note: str = "",
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df`` and mark them complete.

        The marker distinguishes a fully loaded partition, even an empty one, from a partial write.
        """
        self._replace_and_mark(table, values, self.in_buckets(table, df), note)

    def load_partition(
        self, table: Table, value: PartitionValue, df: DataFrame, note: str = ""
    ) -> DataFrame:
        """Set the partition column to ``value``, load ``df`` and return the stored rows."""
        (partition_col,) = table.partition_by
        self.load_partitions(
            table, [value], df.withColumn(partition_col, F.lit(value)), note
        )
        return self.read_partition(table, value)

    def seed(self, table: Table, period: Period, df: DataFrame) -> DataFrame:
        """Load a snapshot built from the full history as the baseline for incremental loads."""
        return self.load_partition(table, period, df, note=SEEDED)

    def read_partition(self, table: Table, value: PartitionValue) -> DataFrame:
        """Read one complete partition without listing or scanning any others."""
        if self.partition_note(table, value) is None:
            raise MissingPartitionError(
                f"{table.name} has no complete partition {value}"
            )
        if self.buckets(table) or table.versioned:
            return self.read(table).filter(F.col(*table.partition_by) == value)
        return self._scan(table, self._partition(table, value))

    def advance(
        self, table: Table, period: Period, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the previous snapshot, load the result and return the stored rows.

        A table's first period starts from an empty DataFrame. Skipping a period, or overwriting a
        seed that has no earlier snapshot, would lose history and raises ``MissingPartitionError``.
        """
        has_history = any(value < period for value in self._partition_values(table))
        if not has_history and self.partition_note(table, period) != SEEDED:
            return self.load_partition(
                table, period, transform(table.no_rows(self.spark))
            )
        one_period = timedelta(days=1) if isinstance(period, date) else 1
        previous_df = self.read_partition(table, period - one_period)
        # With more shuffle partitions than buckets, Spark would shuffle the bucketed snapshot.
        # When the counts match, each task joins one bucket and writes one file.
        with shuffle_partitions(self.spark, self.buckets(table)):
            snapshot_df = transform(previous_df).withColumn(
                *table.partition_by, F.lit(period)
            )
            self._replace_and_mark(table, [period], snapshot_df)
        return self.read_partition(table, period)

    def complete_partitions(self, table: Table) -> set[PartitionValue]:
        """Return the values of all partitions marked complete."""
        return set(self.partition_notes(table))

    def partition_notes(self, table: Table) -> dict[PartitionValue, str]:
        """Map each complete partition's value to the note recorded when it was loaded."""
        if table.versioned:
            notes = self.versions(table).current().notes
            return {
                value: notes[name]
                for name, value in _parse_partition_names(table, notes).items()
            }
        notes = {
            v: self.partition_note(table, v) for v in self._partition_values(table)
        }
        return {value: note for value, note in notes.items() if note is not None}

    def partition_note(self, table: Table, value: PartitionValue) -> str | None:
        """Return the note recorded when the partition was loaded, or None if it is incomplete."""
        if table.versioned:
            return (
                self.versions(table).current().notes.get(_partition_name(table, value))
            )
        return self._partition(table, value).read_note(COMPLETE_MARKER)

    def files(self, table: Table) -> DataFrame:
        """List the table's data files with their ``path``, ``length`` and partition values."""
        folder = self.folder(table)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        subdirs = self.versions(table).current().folders if table.versioned else [""]
        files_df = reader.load([(folder / name).path for name in subdirs]).select(
            "path", "length"
        )
        partition_cols = {
            name: _partition_value_from_path(table.schema[name])
            for name in table.partition_by
        }
        return files_df.withColumns(partition_cols)

    def file_stats(self, table: Table) -> DataFrame:
        """Return one row with ``num_files`` and ``size_bytes``, without opening any data files."""
        return self.files(table).agg(
            F.count("*").alias("num_files"),
            F.zeroifnull(F.sum("length")).alias("size_bytes"),
        )

    def buckets(self, table: Table) -> int | None:
        """Return the table's bucket count in this warehouse, or None if it is not bucketed."""
        return (table.buckets or self.snapshot_buckets) if table.bucket_by else None

    def in_buckets(self, table: Table, df: DataFrame) -> DataFrame:
        """If bucketed, repartition to one task per bucket so tasks don't write to every bucket."""
        num_buckets = self.buckets(table)
        return (
            table.conform(df).repartition(num_buckets, *table.bucket_by)
            if num_buckets
            else df
        )

    def has_hot_bucket(self, *tables: Table, skew_factor: float = 3) -> bool:
        """Check if a bucket across co-bucketed tables exceeds ``skew_factor`` times mean size."""
        files_df = union_by_name(*map(self.files, tables))
        bucket_id = F.regexp_extract("path", BUCKET_ID_PATTERN, 1)
        bucket_sizes_df = files_df.groupBy(bucket_id).agg(F.sum("length").alias("size"))
        mean_size = F.sum("size") / tables[0].buckets
        return bool(
            bucket_sizes_df.agg(F.max("size") > skew_factor * mean_size).first()[0]
        )

    def declared_buckets(self, table: Table) -> int | None:
        """Return the table's bucket count as recorded in the catalog, if any."""
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name(table)}")
        row = details_df.filter(F.col("col_name") == "Num Buckets").first()
        return int(row.data_type) if row else None

    def _replace_and_mark(
        self,
        table: Table,
        values: Iterable[PartitionValue],
        df: DataFrame,
        note: str = "",
    ) -> None:
        def finalize_partition(folder: Folder, old_files: set[str]) -> None:
            if old_files - {COMPLETE_MARKER} and folder.names() == old_files:
                # This partition had no new rows, so dynamic overwrite left its old files in place.
                empty_df = table.no_rows(self.spark).drop(*table.partition_by)
                empty_df.write.parquet(folder.path, mode="overwrite")
            folder.write_note(COMPLETE_MARKER, note)

        values = list(values)
        if table.versioned:
            with self.revising(table) as revision:
                revision.notes |= {
                    _partition_name(table, value): note for value in values
                }
                revision.take((value,) for value in values)
                revision.replace(df)
            return
        folders = [self._partition(table, value) for value in values]
        with ThreadPoolExecutor(FILE_SYSTEM_THREADS) as pool:
            old_listings = list(pool.map(Folder.names, folders))
            self.overwrite_partitions(table, df)
            list(pool.map(finalize_partition, folders, old_listings))

    def _write(
        self, table: Table, df: DataFrame, mode: str, partition_mode: str = "static"
    ) -> None:
        if table.versioned:
            with self.revising(table) as revision:
                if (mode, partition_mode) == ("overwrite", "static"):
                    revision.folders, revision.notes = set(), {}
                (revision.add if mode == "append" else revision.replace)(df)
            return
        self.create(table)
        df = table.conform(df)
        if table.sort_by:
            # Spark re-sorts by the partition columns on write unless they lead the sort order.
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        if self.buckets(table):
            name = self.sql_name(table)
            df.select(*self.spark.table(name).columns).write.mode(mode).insertInto(name)
        else:
            writer = df.write.mode(mode).option(
                "partitionOverwriteMode", partition_mode
            )
            writer.parquet(
                self.folder(table).path, partitionBy=list(table.partition_by)
            )
            self._refresh(table)

    def _record_buckets(self, table: Table, replace: bool) -> None:
        """Record or validate the bucket count. A mismatch would make Spark silently miss rows."""
        metadata_file = f"_{table.name}.buckets"
        stored_count = None if replace else self.root.read_note(metadata_file)
        if stored_count is None:
            self.root.write_note(metadata_file, str(table.buckets))
        elif int(stored_count) != table.buckets:
            raise ValueError(
                f"{table.name} is stored in {stored_count} buckets, not {table.buckets}"
            )

    def _stored_name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}{'_writes' if table.versioned else ''}`"

    def _refresh(self, table: Table) -> None:
        if table.partition_by or table.versioned:
            self.spark.catalog.recoverPartitions(self._stored_name(table))
        else:
            self.spark.catalog.refreshTable(self.sql_name(table))

    def _scan(self, table: Table, folder: Folder) -> DataFrame:
        reader = self.spark.read.schema(table.columns).option(
            "basePath", self.folder(table).path
        )
        return reader.parquet(folder.path).selectExpr(
            *(f"`{n}`" for n in table.schema.names)
        )

    def _partition(self, table: Table, value: PartitionValue) -> Folder:
        return self.folder(table) / _partition_name(table, value)

    def _partition_values(self, table: Table) -> Iterable[PartitionValue]:
        if not table.versioned:
            return _parse_partition_names(table, self.folder(table).names()).values()
        version = self.versions(table).current()
        names = (folder.partition("/")[0] for folder in version.folders)
        return _parse_partition_names(table, {*names, *version.notes}).values()


def _partition_name(table: Table, value: PartitionValue) -> str:
    (partition_col,) = table.partition_by
    if not re.fullmatch(r"[\w.-]+", str(value)):
        raise ValueError(f"{value!r} cannot name a partition of {table.name}")
    return f"{partition_col}={value}"


def _parse_partition_names(
    table: Table, names: Iterable[str]
) -> dict[str, PartitionValue]:
    """Map ``column=value`` partition names to their typed values, ignoring any other names."""
    (partition_col,) = table.partition_by
    match table.schema[partition_col].dataType:
        case DateType():
            parse = date.fromisoformat
        case IntegralType():
            parse = int
        case _:
            parse = str
    prefix = f"{partition_col}="
    return {
        name: parse(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    }


def _partition_value_from_path(field: StructField) -> Column:
    encoded = F.regexp_extract("path", f".*/{field.name}=([^/]*)/", 1)
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.nullif(decoded, F.lit(NULL_VALUE)).cast(field.dataType)
