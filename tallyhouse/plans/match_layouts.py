"""Benchmarks of sort orders and join strategies for choosing the match data's storage layout.

Sorting by low-cardinality columns improves Parquet run-length encoding, and bucketing avoids a
shuffle at join time. The benefit of each depends on the data, so these reports measure it.
"""

import logging
import time
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.joins import BROADCAST_LIMIT_BYTES, estimate_broadcast_size
from tallyhouse.operators.ranking import top_k_rows, order_asc_nulls_last
from tallyhouse.plans.matches import (
    BUCKETED_FOR_HISTORY,
    PLAYER_TOTALS,
    RAW_TABLES,
    load_bucketed,
    aggregate_player_totals,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.layouts import compare_layouts, measure_join
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SORT_ORDERS = {
    "unsorted": (),
    "player": ("player_gamertag",),
    "playlist": ("playlist_id",),
    "map": ("mapid",),
    "playlist_map": ("playlist_id", "mapid"),
    "map_playlist": ("mapid", "playlist_id"),
}

JOIN_COSTS = Table(
    "match_join_costs",
    """strategy string, was_run boolean, join_operator string, joined_rows bigint, shuffles int,
    shuffled_rows bigint, shuffled_bytes bigint, broadcast_rows bigint, broadcast_bytes bigint,
    seconds double""",
)


def compare_joins(
    warehouse: Warehouse,
    matches: DataFrame,
    match_details: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Benchmark three strategies for joining matches to details; store runtime and data movement.

    The matches are broadcast only if they fit within ``broadcast_limit`` bytes. Otherwise the
    broadcast row has ``was_run`` set to false and reports the estimated broadcast size.
    """
    bucketed_matches, bucketed_details = load_bucketed(
        warehouse, BUCKETED_FOR_HISTORY, matches, match_details
    )
    bucketed_matches = bucketed_matches.select(*matches.columns)
    joins = {
        "bucketed": bucketed_details.join(bucketed_matches.hint("merge"), "match_id"),
        "plain": match_details.join(matches.hint("merge"), "match_id"),
    }
    num_matches, estimated_bytes = estimate_broadcast_size(matches)
    if estimated_bytes <= broadcast_limit:
        joins["broadcast"] = match_details.join(F.broadcast(matches), "match_id")

    strategies = ("bucketed", "plain", "broadcast")
    metrics = {
        name: {"strategy": name, "was_run": name in joins} for name in strategies
    }
    metrics["broadcast"] |= {
        "broadcast_rows": num_matches,
        "broadcast_bytes": estimated_bytes,
    }
    metrics["broadcast"] |= {"shuffles": 0, "shuffled_rows": 0, "shuffled_bytes": 0}
    for name, joined in joins.items():
        start_time = time.perf_counter()
        metrics[name] |= measure_join(joined)._asdict()
        metrics[name]["seconds"] = time.perf_counter() - start_time
        log.info("Join cost: %s", metrics[name])
    arrow_table = pa.Table.from_pylist(
        list(metrics.values()), to_arrow_schema(JOIN_COSTS.schema)
    )
    return warehouse.overwrite(JOIN_COSTS, warehouse.spark.createDataFrame(arrow_table))


def match_sort_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sort orders by the on-disk size of the player totals table, smallest first."""
    totals = checkpoint(
        aggregate_player_totals(*read_raw_tables(spark, data_dir, *RAW_TABLES))
    )
    layouts = {
        name: replace(
            PLAYER_TOTALS, name=f"{PLAYER_TOTALS.name}_{name}", sort_by=sort_columns
        )
        for name, sort_columns in SORT_ORDERS.items()
    }
    sizes = compare_layouts(Warehouse.scratch(spark), totals, layouts)
    ranked = top_k_rows(
        sizes, order_asc_nulls_last("size_bytes", "layout"), len(layouts)
    )
    return ranked.withColumn("is_smallest", F.col("position") == 1)


def match_join_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data movement for bucketed, shuffle and broadcast joins of matches and details."""
    inputs = read_raw_tables(spark, data_dir, "matches", "match_details")
    # Drop timings because they vary between runs. They remain in the log and the stored table.
    return compare_joins(Warehouse.scratch(spark), *inputs).drop("seconds")
