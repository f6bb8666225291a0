"""Small-file compaction: merge a versioned table's appended files into fewer, sorted files."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.versions import Partition, partition_of
from tallyhouse.sources.warehouse import Table, Warehouse

FILE_BYTES = 128 * 2**20
SORT_ROWS = 1_000_000
MIN_FILE_FRACTION = 1 / 8
# Headroom for files planned near the minimum size, since rows compress better once merged.
SHRINK_FACTOR = 1.5
ROW_POSITION_COLUMNS = ("_metadata.file_path", "_metadata.row_index")


def compact(warehouse: Warehouse, table: Table, file_bytes: int = FILE_BYTES) -> None:
    """Compact each partition's small files into files of about ``file_bytes``. Data is unchanged.

    Writes whose files average at least half that size are skipped, so the cost scales with the data
    appended since the last compaction. Merged rows may compress better than the original files, so
    undersized output is merged again, which makes the operation idempotent. A bucketed table gets
    one file per bucket instead.

    In a sorted or partitioned table, each file is sorted by a single task, which needs many times
    the file's size to do so. Such a file is therefore also considered full at ``SORT_ROWS`` rows,
    provided it has reached ``MIN_FILE_FRACTION`` of the target size.
    """
    buckets = warehouse.buckets(table)
    previous_file_count = math.inf
    limit_rows = (table.sort_by or table.partition_by) and not buckets
    min_file_bytes = file_bytes * MIN_FILE_FRACTION

    def estimate_file_count(size: int, num_rows: int, min_bytes: float) -> int:
        return buckets or math.ceil(
            max(size / file_bytes, min(num_rows / SORT_ROWS, size / min_bytes))
        )

    while True:
        with warehouse.revising(table) as revision:
            stats, small_folders, target_counts = (
                _get_partition_file_stats(warehouse, table),
                defaultdict(list),
                {},
            )
            candidates = [
                name
                for name, (num_files, size) in stats.items()
                if size < num_files * file_bytes / 2
            ]
            row_counts = Counter(
                revision.versions.row_counts(candidates)
                if limit_rows and candidates
                else {}
            )
            for folder in candidates:
                num_files, size = stats[folder]
                if (
                    row_counts[folder] < num_files * SORT_ROWS / 2
                    or size < num_files * min_file_bytes
                ):
                    small_folders[partition_of(folder)].append(folder)
            for partition, folders in small_folders.items():
                num_files, size = map(sum, zip(*map(stats.get, folders), strict=True))
                num_rows = sum(row_counts[folder] for folder in folders)
                if num_files > estimate_file_count(size, num_rows, min_file_bytes):
                    target_counts[partition] = estimate_file_count(
                        size, num_rows, SHRINK_FACTOR * min_file_bytes
                    )
            current_file_count = sum(num_files for num_files, _ in stats.values())
            if not target_counts or current_file_count >= previous_file_count:
                return
            df = revision.take_folders(
                [folder for key in target_counts for folder in small_folders[key]]
            )
            revision.put_back(
                _repartition_by_output_file(
                    df,
                    table,
                    target_counts,
                    table.bucket_by if buckets else ROW_POSITION_COLUMNS,
                )
            )
        previous_file_count = current_file_count


def _get_partition_file_stats(
    warehouse: Warehouse, table: Table
) -> dict[str, tuple[int, int]]:
    depth = len(table.partition_by) + 1
    folder = F.array_join(F.slice(F.split("path", "/"), -depth - 1, depth), "/")
    stats_df = warehouse.files(table).groupBy(folder).agg(F.count("*"), F.sum("length"))
    return {name: (num_files, size) for name, num_files, size in stats_df.collect()}


def _repartition_by_output_file(
    df: DataFrame,
    table: Table,
    file_counts: dict[Partition, int],
    hash_columns: Sequence[str],
) -> DataFrame:
    """Repartition to one task per output file, so large partitions are written in parallel."""
    end_offsets = list(accumulate(file_counts.values()))
    partition_values = pa.array(map(list, file_counts), pa.list_(pa.string()))
    task_ranges = pa.table(
        {
            "_partition": partition_values,
            "_files": list(file_counts.values()),
            "_end": end_offsets,
        }
    )
    partition_key = F.array(
        *(F.col(name).cast("string") for name in table.partition_by)
    )
    return (
        df.withColumns(
            {
                "_partition": partition_key.cast("array<string>"),
                "_place": F.hash(*hash_columns),
            }
        )
        .join(F.broadcast(df.sparkSession.createDataFrame(task_ranges)), "_partition")
        .withColumn(
            "_task", (F.col("_end") - 1 - F.pmod("_place", "_files")).cast("int")
        )
        .repartitionById(end_offsets[-1], "_task")
    )
