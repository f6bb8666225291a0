"""Data quality checks on the raw tables: record validity, referential integrity and daily volume.

Parquet does not enforce constraints, so these reports are how bad input is detected. All checks
are read-only.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import event_day
from tallyhouse.operators.calendars import fill_with_zeros
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quality import (
    NotNull,
    Unique,
    audit,
    find_orphan_keys,
    first_violated_rule,
    require_passed,
    validate_schema,
)
from tallyhouse.plans.activity import LATEST_DAY
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import SCHEMAS, raw_path, read_raw, read_raw_tables

EVENT_RULES = (NotNull("host"), NotNull("url"), NotNull("event_time"))
DEVICE_RULES = (
    NotNull("device_id"),
    NotNull("browser_type"),
    NotNull("os_type"),
    NotNull("device_type"),
    Unique(("device_id",)),
)
RECORD_RULES = {"web_events": EVENT_RULES, "devices": DEVICE_RULES}

# Foreign key relationships, as (fact table, referenced table, join key).
RELATIONS = {
    "event_device": ("web_events", "devices", "device_id"),
    "detail_game": ("game_details", "games", "game_id"),
    "detail_match": ("match_details", "matches", "match_id"),
}


def events_contract_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each data quality rule on events and devices.

    A missing column or type mismatch always raises ``DataQualityError``. With ``strict``, so does
    any rule violation.
    """
    reports = []
    for table_name, rules in RECORD_RULES.items():
        raw_df = spark.read.parquet(raw_path(data_dir, table_name))
        validate_schema(raw_df, table_name, StructType.fromDDL(SCHEMAS[table_name]))
        reports.append(audit(raw_df, table_name, rules))
    report = union_by_name(*reports)
    if strict:
        require_passed(report)
    return report


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table foreign keys with no match in their dimension or header table."""
    reports = [
        find_orphan_keys(
            *read_raw_tables(spark, data_dir, fact_table, dim_table), key
        ).select(
            F.lit(relation).alias("relation"),
            F.col(key).cast("string").alias("missing_key"),
            "row_count",
        )
        for relation, (fact_table, dim_table, key) in RELATIONS.items()
    ]
    return union_by_name(*reports)


def compute_daily_health(
    web_events: DataFrame, factor: float, through: date | None
) -> DataFrame:
    """Compute daily volume and anonymous and incomplete event shares, up to at least ``through``.

    A day is flagged as unusual if its volume is more than ``factor`` times higher or lower than
    the median of the previous seven days. Missing dates are zero-filled. Events with a null
    timestamp are counted in a separate row with a null date.
    """
    daily_counts = checkpoint(
        web_events.groupBy(event_day(web_events).alias("date")).agg(
            F.count("*").alias("num_events"),
            F.count_if(F.isnull("user_id")).alias("anonymous"),
            F.count(first_violated_rule(EVENT_RULES)).alias("incomplete"),
        )
    )
    (last_day,) = daily_counts.agg(F.greatest(F.max("date"), F.lit(through))).first()
    zero_filled = fill_with_zeros(
        daily_counts.filter(F.isnotnull("date")), [], "date", through=last_day
    )
    median = F.percentile("num_events", 0.5).over(
        Window.orderBy("date").rowsBetween(-7, -1)
    )
    volume = F.col("num_events")
    baseline = F.col("usual_events")
    return union_by_name(
        zero_filled.withColumn("usual_events", median),
        daily_counts.filter(F.isnull("date")),
    ).select(
        "date",
        volume,
        F.try_divide("anonymous", volume).alias("anonymous_share"),
        F.try_divide("incomplete", volume).alias("incomplete_share"),
        baseline,
        (~volume.between(baseline / factor, baseline * factor)).alias("is_unusual"),
    )


def event_log_health(
    spark: SparkSession,
    data_dir: str,
    factor: float = 2,
    through: date | None = LATEST_DAY,
) -> DataFrame:
    """Report daily volume and the share of unusable events, to catch a bad delivery before use.

    ``through`` is the last date for which data is expected.
    """
    return compute_daily_health(
        read_raw(spark, data_dir, "web_events"), factor, through
    )
