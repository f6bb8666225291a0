"""Event log ingestion, device enrichment, storage layout and queries.

Events have no primary key, so they are not deduplicated. If a device has several rows in the
devices table, the join returns its events once per matching row.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import unicode_upper
from tallyhouse.functions.times import event_day
from tallyhouse.operators.balancing import (
    TARGET_TASK_BYTES,
    Workload,
    estimate_sort_bytes,
)
from tallyhouse.operators.quality import first_violated_rule
from tallyhouse.operators.ranking import top_k_rows, order_asc_nulls_last
from tallyhouse.operators.sequences import with_global_row_number
from tallyhouse.plans.data_quality import EVENT_RULES
from tallyhouse.scratch import staged
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_declared_csv
from tallyhouse.sources.layouts import compare_layouts
from tallyhouse.sources.raw import SCHEMAS, read_raw, read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

# Fill value for null referrers in enriched events. Downstream consumers expect this spelling.
DEFAULT_REFERRER = "unknow"

IDENTIFIED_EVENTS_OF_DAY = """
    SELECT user_id, device_id, browser_type, os_type, device_type, referrer, host, url, event_time
    FROM {web_events} JOIN {devices} USING (device_id)
    WHERE user_id IS NOT NULL AND event_date = :run_date
"""

LOADED_EVENTS = Table(
    "events_loaded",
    f"{SCHEMAS['web_events']}, delivery string",
    partition_by=("delivery",),
    personal=True,
)
REJECTED_EVENTS = Table(
    "events_rejected",
    "reason string, record string, user_id bigint, delivery string",
    partition_by=("delivery",),
    personal=True,
)
EVENTS = Table(
    "events",
    """url string, referrer string, browser_family string, os_family string, device_family string,
    host string, event_time timestamp_ntz, event_date date, event_year int""",
    partition_by=("event_year",),
    sort_by=("event_date", "host"),
)
EVENT_LAYOUTS = {
    "sorted": replace(EVENTS, name="events_sorted"),
    "unsorted": replace(EVENTS, name="events_unsorted", sort_by=()),
}


def enrich_identified_events(
    web_events: DataFrame, devices: DataFrame, default_referrer: str = DEFAULT_REFERRER
) -> DataFrame:
    """Join identified users' events to every matching device row, uppercasing the browser type."""
    normalized_devices = devices.withColumn(
        "browser_type", unicode_upper(F.col("browser_type"))
    )
    events = web_events.filter(F.isnotnull("user_id")).fillna(
        default_referrer, ["referrer"]
    )
    return events.join(normalized_devices, "device_id").select(
        "user_id",
        "device_id",
        "browser_type",
        "os_type",
        "device_type",
        "referrer",
        "host",
        "url",
        "event_time",
    )


def enrich_with_device_families(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join events to their browser, OS and device families, and add the event date and year."""
    column_renames = {
        f"{prefix}_type": f"{prefix}_family" for prefix in ("browser", "os", "device")
    }
    return web_events.join(
        devices.withColumnsRenamed(column_renames), "device_id", "left"
    ).withColumns(
        {"event_date": F.to_date("event_time"), "event_year": F.year("event_time")}
    )


def run_sql(
    spark: SparkSession, statement: str, run_date: date, **inputs: DataFrame
) -> DataFrame:
    """Run a SQL statement that references its inputs as ``{name}`` and the date as ``:run_date``.

    The date is bound as a parameter, and no temporary views remain after the call.
    """
    return spark.sql(statement, args={"run_date": run_date}, **inputs)


def read_event_files(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read and validate CSV events. Invalid rows get a ``reason`` and their raw text in ``record``."""
    schema = StructType.fromDDL(SCHEMAS["web_events"])
    reason = F.col("reason")
    records = read_declared_csv(
        spark, path, schema, line_end=line_end, quoted_line_breaks=quoted_line_breaks
    )
    validated = records.withColumn(
        "reason", F.coalesce("parse_error", first_violated_rule(EVENT_RULES))
    )
    raw_record = F.when(reason.isNotNull(), F.to_json("raw"))
    return validated.select(*schema.names, reason, raw_record.alias("record"))


def ingest_event_files(
    warehouse: Warehouse,
    path: str,
    delivery: str,
    line_end: str | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Load a delivery of CSV files, quarantining the records that fail validation.

    Each delivery is a partition in both the loaded and rejected tables, so reloading is idempotent.
    """
    reason = F.col("reason")
    with staged(
        read_event_files(warehouse.spark, path, line_end, quoted_line_breaks)
    ) as records:
        valid = records.filter(reason.isNull())
        rejected = records.filter(reason.isNotNull())
        loaded, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.load_partition(LOADED_EVENTS, delivery, valid),
            lambda: warehouse.load_partition(REJECTED_EVENTS, delivery, rejected),
        )
    return loaded


def load_events(
    warehouse: Warehouse, web_events: DataFrame, devices: DataFrame
) -> DataFrame:
    """Recreate and load the events table, partitioned by year and sorted within each file."""
    warehouse.create(EVENTS, replace=True)
    return warehouse.overwrite(
        EVENTS, _repartition_for_sort(enrich_with_device_families(web_events, devices))
    )


def _repartition_for_sort(events: DataFrame) -> DataFrame:
    """Repartition events so each task can sort in memory. Small inputs keep their partitioning.

    Larger inputs are range-partitioned by date, with skewed dates or hosts split across tasks.
    """
    projected = events.select(*EVENTS.schema.names)
    workload = Workload.measure(
        projected, "event_date", estimate_sort_bytes(EVENTS.schema)
    )
    return (
        workload.dealt(projected.columns)
        if workload.total_bytes > TARGET_TASK_BYTES
        else projected
    )


def _read_events_and_devices(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_raw_tables(spark, data_dir, "web_events", "devices")


def events_device_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identified users' events, enriched with browser, OS and device type."""
    return enrich_identified_events(*_read_events_and_devices(spark, data_dir))


def events_sql_report(
    spark: SparkSession,
    data_dir: str,
    statement: str = IDENTIFIED_EVENTS_OF_DAY,
    day: date = date(2023, 1, 1),
) -> DataFrame:
    """Run SQL over the raw tables. The default joins one day's identified events to devices.

    ``web_events`` exposes ``event_date``, which allows partition pruning on a partitioned log.
    """
    referenced_tables = [name for name in SCHEMAS if f"{{{name}}}" in statement]
    inputs = {name: read_raw(spark, data_dir, name) for name in referenced_tables}
    if (events := inputs.get("web_events")) is not None:
        inputs["web_events"] = events.withColumn("event_date", event_day(events))
    return run_sql(spark, statement, day, **inputs)


def events_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events with their device families into the warehouse and read the table back."""
    return load_events(
        Warehouse.scratch(spark), *_read_events_and_devices(spark, data_dir)
    )


def events_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count, file count and size in bytes of the sorted and unsorted events tables."""
    events = _repartition_for_sort(
        enrich_with_device_families(*_read_events_and_devices(spark, data_dir))
    )
    return compare_layouts(Warehouse.scratch(spark), events, EVENT_LAYOUTS)


def events_global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with a global row number, ordered by date and host."""
    events = read_raw(spark, data_dir, "web_events").drop("event_date")
    # Break ties on the row index within the file, so even duplicate rows are spread across tasks.
    keyed_events = events.select(
        F.to_date("event_time").alias("event_date"), "*", "_metadata.row_index"
    )
    return with_global_row_number(
        keyed_events, ["event_date", "host", "row_index"]
    ).drop("row_index")


def events_first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the earliest ``count`` events as a deterministic preview of the log."""
    events = read_raw(spark, data_dir, "web_events").drop("event_date")
    return top_k_rows(
        events, order_asc_nulls_last("event_time", *events.columns), count
    )
