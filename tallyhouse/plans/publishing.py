"""Audit event deliveries per day and publish the days that pass to the event log.

A high rejection rate suggests a systematic failure rather than isolated bad records, so the whole
day is quarantined and readers keep seeing the existing partition. All other days in the delivery
replace their stored partitions in one atomic commit.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import event_day
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.event_log import read_event_files
from tallyhouse.scratch import staged
from tallyhouse.session import min_shuffle_partitions
from tallyhouse.sources.csv_files import get_input_size_bytes
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Table, Warehouse

MAX_REJECTED_SHARE = 1 / 40
# Maximum input bytes per shuffle partition. Spark coalesces small partitions at runtime.
PARTITION_BYTES = 64 * 2**20

EVENT_LOG = Table(
    "event_log",
    f"{SCHEMAS['web_events']}, event_date date",
    partition_by=("event_date",),
    personal=True,
)
SET_ASIDE = Table(
    "event_log_set_aside",
    f"{EVENT_LOG.columns}, reason string, copies bigint, record string, delivery string",
    partition_by=("delivery",),
    personal=True,
)
AUDITS = Table(
    "event_log_audits",
    "event_date date, delivered_rows bigint, rejected_rows bigint, outcome string, delivery string",
    partition_by=("delivery",),
)


def load_event_log(warehouse: Warehouse, web_events: DataFrame, through: date) -> None:
    """Overwrite the log with events up to ``through`` or with a null time, without auditing."""
    events = web_events.withColumn("event_date", event_day(web_events))
    is_after_cutoff = F.col("event_date") > through
    warehouse.overwrite(
        EVENT_LOG, _rebalance_by_day(events.filter(~is_after_cutoff.eqNullSafe(True)))
    )


def load_event_day(warehouse: Warehouse, web_events: DataFrame, day: date) -> DataFrame:
    """Overwrite one daily partition of the event log, without auditing."""
    return warehouse.load_partition(
        EVENT_LOG, day, web_events.filter(event_day(web_events) == day)
    )


def publish_event_files(
    warehouse: Warehouse,
    path: str,
    delivery_id: str,
    max_rejected_share: float = MAX_REJECTED_SHARE,
    line_end: str | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Audit a delivery of CSV files, publish the days that pass, and return each day's result.

    A record is rejected if it cannot be parsed, is missing its host, url or time, or is an exact
    duplicate. A day is quarantined if its rejection rate exceeds ``max_rejected_share``. All
    unpublished records go to the quarantine table with their reason, under ``delivery_id``.

    Deduplication shuffles nearly every record, and Spark never splits an aggregation's shuffle
    partitions, so the partition count scales with the input size even if the session sets fewer.
    """
    num_partitions = math.ceil(
        get_input_size_bytes(warehouse.spark, path) / PARTITION_BYTES
    )
    day = F.col("event_date")
    copies = F.col("copies")
    is_valid = F.isnull("reason")
    records = read_event_files(warehouse.spark, path, line_end, quoted_line_breaks)
    deduplicated = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    rejected_count = copies - is_valid.cast("int")
    counts = F.sum(copies).alias("delivered_rows"), F.sum(rejected_count).alias(
        "rejected_rows"
    )
    fails_audit = F.col("rejected_rows") / F.col("delivered_rows") > max_rejected_share
    with (
        min_shuffle_partitions(warehouse.spark, num_partitions),
        staged(
            deduplicated.withColumn("event_date", F.to_date("event_time"))
        ) as events,
        staged(events.groupBy(day).agg(*counts)) as audit,
    ):
        passed_days = audit.filter(~fails_audit).select(day.cast("string")).collect()
        day_passed = day.cast("string").isin(
            [date_str for (date_str,) in passed_days if date_str]
        )
        quarantined = _build_quarantine_records(
            events, rejected_count, held=is_valid & ~day_passed
        )
        warehouse.load_partition(SET_ASIDE, delivery_id, quarantined)
        with warehouse.revising(EVENT_LOG) as revision:
            partition_exists = F.array(day.cast("string")).isin(
                *map(_to_string_array, revision.partitions)
            )
            revision.take(passed_days)
            revision.add(_rebalance_by_day(events.filter(is_valid & day_passed)))
        outcome = (
            F.when(fails_audit, "held")
            .when(partition_exists, "replaced")
            .otherwise("added")
        )
        return warehouse.load_partition(
            AUDITS, delivery_id, audit.withColumn("outcome", outcome)
        )


def build_delivery_report(warehouse: Warehouse, delivery_id: str) -> DataFrame:
    """Return the audit result and published row and URL counts per stored or delivered day."""
    audit = warehouse.read_partition(AUDITS, delivery_id)
    published = (
        warehouse.read(EVENT_LOG)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("published_rows"),
            F.count_distinct("url").alias("published_urls"),
        )
    )
    agg_exprs = (
        F.coalesce(F.max(name), F.lit("untouched" if name == "outcome" else 0)).alias(
            name
        )
        for name in (
            "delivered_rows",
            "rejected_rows",
            "outcome",
            *published.columns[1:],
        )
    )
    return union_by_name(audit, published).groupBy("event_date").agg(*agg_exprs)


def _build_quarantine_records(
    events: DataFrame, rejected_count: Column, held: Column
) -> DataFrame:
    """Build the rejected and ``day_held`` rows in a single pass. A record can produce both."""
    rejected_entry = F.coalesce("reason", F.lit("repeated")), rejected_count
    held_entry = F.lit("day_held"), held.cast("bigint")
    entries = F.stack(F.lit(2), *rejected_entry, *held_entry).alias("reason", "copies")
    return (
        events.filter((rejected_count > 0) | held)
        .select(*events.drop("reason", "copies").columns, entries)
        .filter(F.col("copies") > 0)
    )


def _rebalance_by_day(events: DataFrame) -> DataFrame:
    """Rebalance by date to avoid small files. Spark splits skewed dates across several tasks."""
    return events.hint("rebalance", "event_date")


def _to_string_array(partition: tuple) -> Column:
    return F.lit(list(partition)).cast("array<string>")
