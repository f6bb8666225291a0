"""Durable storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by ``stage`` during this thread's innermost active ``stage_result`` call.
_STAGED: ContextVar[list[str]] = ContextVar("staged")
# Scratch folders created by any thread, with one list per active ``releasing_scratch`` block.
_TO_RELEASE: list[list[str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which holds all intermediate results.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = f"{get_shared_folder(spark)}/scratch_{uuid.uuid4().hex}"
    if _TO_RELEASE:
        _TO_RELEASE[-1].append(folder)
    return folder


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch folders created in a ``with`` block, and any databases named after them.

    The block must write out its results before exiting, and the process must run no other work
    concurrently. Pre-existing folders are left intact, and nothing is deleted on failure.
    """
    _TO_RELEASE.append([])
    try:
        yield
    finally:
        created_folders = _TO_RELEASE.pop()
    for folder in created_folders:
        spark.sql(f"DROP DATABASE IF EXISTS `{folder.rpartition('/')[2]}` CASCADE")
    delete_owned_folders(spark, created_folders)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, truncating the lineage and giving accurate size statistics.

    Unlike this, ``checkpoint`` retains Spark's size estimate. Joins multiply those estimates, so in
    a loop they quickly grow to millions of digits and stall query planning.
    """
    folder = new_scratch_path(rows.sparkSession)
    rows.write.parquet(folder, mode="errorifexists")
    _STAGED.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete the intermediate tables it staged.

    Tables staged before the call are left intact, and nothing is deleted on failure.
    """
    intermediate_folders: list[str] = []
    token = _STAGED.set(intermediate_folders)
    try:
        rows = compute()
    finally:
        _STAGED.reset(token)
    result = stage(rows)
    delete_owned_folders(rows.sparkSession, intermediate_folders)
    return result


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for a ``with`` block and delete the staged copy on exit, even on failure."""
    spark = rows.sparkSession
    folder = new_scratch_path(rows.sparkSession)
    try:
        rows.write.parquet(folder, mode="errorifexists")
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        delete_owned_folders(spark, [folder])


def delete_owned_folders(spark: SparkSession, owned_folders: list[str]) -> None:
    """Recursively delete folders. Callers must pass only folders that this process created."""
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, owned_folders):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
