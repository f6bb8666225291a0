"""Apply user erasure requests to the event log and the downstream tables that hold user data.

Requests are persisted first, so every later load of a personal data table excludes those users,
and an interrupted erasure can be completed by rerunning it.

The raw tables are owned by upstream producers and are not modified. The two usage rollups are
derived directly from the staged usage, and ``load_usage_rollups`` overwrites them.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_by_bloom_filter, union_by_name
from tallyhouse.plans import (
    activity,
    device_usage,
    event_log,
    experiments,
    growth,
    monthly_metrics,
    publishing,
)
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import ERASED_USERS, Table, Warehouse
from tallyhouse.streaming.user_activity import USER_ACTIVITY

log = logging.getLogger(__name__)

PERSONAL_TABLES = (
    publishing.EVENT_LOG,
    publishing.SET_ASIDE,
    event_log.LOADED_EVENTS,
    event_log.REJECTED_EVENTS,
    activity.USERS_CUMULATED,
    activity.USERS_NEWEST_FIRST,
    activity.USER_DEVICES_CUMULATED,
    activity.USER_DATELIST_INT,
    growth.GROWTH,
    monthly_metrics.ARRAY_METRICS,
    monthly_metrics.MONTHLY_HITS,
    device_usage.STAGED_USAGE,
    experiments.UNIT_REVENUE,
    USER_ACTIVITY,
)


def erase_users(
    warehouse: Warehouse, requests: DataFrame, tables: Sequence[Table] = PERSONAL_TABLES
) -> DataFrame:
    """Erase the ``user_id``s in ``requests`` and all earlier requests from personal data ``tables``.

    Returns the ``erased_rows`` count for each affected ``table_name`` and ``partition``. Only those
    partitions are rewritten. Retired directories from this run are deleted immediately. Those from
    earlier runs are logged in a warning, and must be deleted manually to complete the erasure.
    """
    if non_personal_names := [table.name for table in tables if not table.personal]:
        raise ValueError(
            f"Later loads would bring the users back into {', '.join(non_personal_names)}"
        )
    user_ids = ERASED_USERS.conform(requests).filter(F.isnotnull("user_id")).distinct()
    warehouse.append(ERASED_USERS, warehouse.without_erased(user_ids))
    target_tables = [
        table for table in tables if warehouse.root.has(table.name)
    ] or tables[:1]
    return union_by_name(
        *run_concurrently(
            warehouse.spark,
            *(partial(_erase_from_table, warehouse, t) for t in target_tables),
        )
    )


def erase_listed_users(
    warehouse: Warehouse, path: str, only: tuple[str, ...] = ()
) -> DataFrame:
    """Erase the users listed in a file, one ID per line.

    Applies to the tables named in ``only``, or to all personal data tables by default.
    """
    tables_by_name = {table.name: table for table in PERSONAL_TABLES}
    requests = warehouse.spark.read.csv(path, ERASED_USERS.schema, mode="FAILFAST")
    return erase_users(
        warehouse, requests, [tables_by_name[name] for name in only or tables_by_name]
    )


def _erase_from_table(warehouse: Warehouse, table: Table) -> DataFrame:
    user_id = F.col("user_id").cast(table.schema["user_id"].dataType).alias("user_id")
    erased_users = warehouse.read(ERASED_USERS).select(user_id)
    candidates, _ = split_by_bloom_filter(
        warehouse.read(table), erased_users, ["user_id"]
    )
    match_counts = (
        candidates.join(erased_users, "user_id", "left_semi")
        .groupBy(*table.partition_by)
        .count()
    )
    match_counts = stage(match_counts.filter(F.col("count") > 0))
    partition_values = [F.col(name).cast("string") for name in table.partition_by]
    if affected_partitions := match_counts.select(*partition_values).collect():
        with warehouse.revising(table) as revision:
            candidates, unmatched = split_by_bloom_filter(
                revision.take(affected_partitions), erased_users, ["user_id"]
            )
            revision.put_back(
                unmatched.unionByName(warehouse.without_erased(candidates))
            )
    if remaining_dirs := warehouse.versions(table).discard_retired():
        log.warning(
            "Earlier runs' folders may hold erased rows. Delete:\n%s",
            "\n".join(remaining_dirs),
        )
    partition_spec = F.map_from_arrays(
        F.lit(list(table.partition_by)), F.array(*partition_values)
    )
    return match_counts.select(
        F.lit(table.name).alias("table_name"),
        partition_spec.cast("map<string, string>").alias("partition"),
        F.col("count").alias("erased_rows"),
    )
