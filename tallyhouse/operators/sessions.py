"""Batch sessionization. ``streaming.windows`` computes the same sessions on a stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import shift_timestamp, floor_timestamp


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions whose consecutive events are at most ``gap`` apart.

    Returns ``session_start``, ``session_end`` (the last event plus ``gap``) and ``num_events``.

    Events in the same time bucket of width ``gap`` always share a session, so they are aggregated
    before the shuffle. With a five-minute gap, even a hot key has at most 288 rows per day.
    """
    time_buckets = (
        events.filter(F.isnotnull(time_col))
        .groupBy(*keys, floor_timestamp(F.col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            shift_timestamp(F.max(time_col), gap).alias("session_end"),
            F.count("*").alias("num_events"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    return (
        time_buckets.withColumn(
            "_opens", F.col("session_start") > F.lag("session_end").over(window)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("num_events").alias("num_events"),
        )
        .drop("_session")
    )
