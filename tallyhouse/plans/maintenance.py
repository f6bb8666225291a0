"""Maintenance for versioned tables: compact small files and list unreferenced folders."""

from pyspark.sql import DataFrame

from tallyhouse.plans import graph, monthly_metrics
from tallyhouse.plans.erasure import PERSONAL_TABLES
from tallyhouse.sources.compaction import FILE_BYTES, compact
from tallyhouse.sources.warehouse import ERASED_USERS, Warehouse
from tallyhouse.streaming import jobs

VERSIONED_TABLES = {
    table.name: table
    for table in (
        *PERSONAL_TABLES,
        *jobs.TABLES,
        graph.VERTICES,
        graph.EDGES,
        monthly_metrics.HOST_ACTIVITY,
        monthly_metrics.VISITOR_SKETCHES,
        ERASED_USERS,
    )
}


def compact_table(
    warehouse: Warehouse, name: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact a table's small files into fewer sorted files and return its file count and size.

    Deletes the files replaced by this run. Use ``list_unreferenced_folders`` to find those left
    by earlier runs.
    """
    table = VERSIONED_TABLES[name]
    compact(warehouse, table, file_bytes)
    warehouse.versions(table).discard_retired()
    return warehouse.file_stats(table)


def list_unreferenced_folders(warehouse: Warehouse) -> str:
    """List the folders that no table references, one per line. Run only while no job is writing."""
    existing_tables = (
        table for name, table in VERSIONED_TABLES.items() if warehouse.root.has(name)
    )
    return "\n".join(
        path
        for table in existing_tables
        for path in warehouse.versions(table).retired()
    )
