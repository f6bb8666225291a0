"""Helpers for creating a Spark session and sharing it between jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state (open windows and sessions) off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTING_LOCKS = {}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``DEFAULT_SETTINGS`` for keys that are not configured."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A per-setting lock serializes overrides."""
    with _SETTING_LOCKS.setdefault(name, threading.RLock()):
        original = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original)


def shuffle_partitions(
    spark: SparkSession, count: int | None
) -> AbstractContextManager[None]:
    """Use ``count`` shuffle partitions within a ``with`` block. No-op if ``count`` is None."""
    return (
        setting(spark, SHUFFLE_PARTITIONS_SETTING, str(count))
        if count
        else nullcontext()
    )


def min_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Use at least ``count`` shuffle partitions within a ``with`` block."""
    exceeds_current = count > int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return shuffle_partitions(spark, count if exceeds_current else None)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps the cluster busy while one write waits for its straggler tasks.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
