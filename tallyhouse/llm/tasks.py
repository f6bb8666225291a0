"""Helpers to run Arrow code on size-bounded slices in Spark tasks and materialise the results."""

import ctypes
import platform
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.scratch import stage
from tallyhouse.session import SHUFFLE_PARTITIONS_SETTING, setting
from tallyhouse.shipping import ship_package

SLICE_BYTES = 4 * 2**20
# Shorter calls use little memory, so releasing it is not worth the overhead.
RELEASE_AFTER_SECONDS = 0.05
BATCH_BYTES = 2 * SLICE_BYTES
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Result columns in schema order: Arrow arrays, numpy arrays or lists.
type Columns = Sequence


def slice_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``target_bytes`` of ``column``, plus at most one row."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``target_bytes`` of ``text``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            part
            for batch in batches
            for part in slice_batch(batch, "text", target_bytes)
        )
        return (_call_and_release(func, part) for part in slices)

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure group sizes are bounded.

    A small group can be expensive to process, so an explicit repartition prevents coalescing.
    """
    spark = df.sparkSession
    build_batch = _make_batch_builder(spark, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(_call_and_release(func, group)))

    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), min_partitions
    )
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInArrow(apply, schema)
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per row.

    ``func`` receives the arguments as Arrow arrays, sliced by the byte size of the first.
    """
    build_batch = _make_batch_builder(spark, schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        slices = slice_batch(batch, "0", SLICE_BYTES)
        results = [
            build_batch(_call_and_release(func, *part.columns)) for part in slices
        ]
        return pa.concat_batches(results or [build_batch([])]).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Transpose row tuples into column lists."""
    return [list(column) for column in zip(*rows, strict=True)]


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared directory and clean up its shuffle files.

    Arrow batch size is capped during the write, since the executor and its worker both buffer them.
    """
    spark = df.sparkSession
    with shuffle_cleanup(spark), setting(spark, MAX_BATCH_BYTES_CONF, str(BATCH_BYTES)):
        return stage(df)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    return setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def _call_and_release(func: Callable[..., Columns], *args: object) -> Columns:
    """Call ``func``, then release unused memory to the operating system.

    The Arrow and libc allocators both retain freed memory. Workers are reused across jobs, so
    they would otherwise grow to the sum of both allocators' peak usage.
    """
    start_time = time.monotonic()
    result = func(*args)
    if time.monotonic() - start_time > RELEASE_AFTER_SECONDS:
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)
    return result


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function for tasks to build a batch from columns. Empty input gives zero rows."""
    ship_package(spark)
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(columns) or [[]] * len(fields), schema=fields
    )
