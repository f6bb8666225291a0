"""Measure how a table's layout affects storage size and join cost."""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse


def compare_layouts(
    warehouse: Warehouse, df: DataFrame, layouts: Mapping[str, Table]
) -> DataFrame:
    """Write ``df`` in each layout and return the row count, file count and size per layout."""

    def write_and_measure(name: str, table: Table) -> DataFrame:
        count_df = warehouse.overwrite(table, df).agg(F.count("*").alias("row_count"))
        return union_by_name(count_df, warehouse.file_stats(table)).withColumn(
            "layout", F.lit(name)
        )

    writes = (
        partial(write_and_measure, name, table) for name, table in layouts.items()
    )
    stats_df = union_by_name(*run_concurrently(warehouse.spark, *writes))
    return stats_df.groupBy("layout").agg(
        *(F.sum(name).alias(name) for name in ("row_count", "num_files", "size_bytes"))
    )


class JoinCost(NamedTuple):
    """Shuffle and broadcast metrics for a join. Byte counts are uncompressed."""

    join_operator: str | None
    joined_rows: int
    shuffles: int
    shuffled_rows: int
    shuffled_bytes: int
    broadcast_rows: int
    broadcast_bytes: int


def measure_join(joined_df: DataFrame) -> JoinCost:
    """Execute a join without column pruning and return its cost from the plan's metrics."""
    checksum_df = joined_df.agg(F.count("*"), F.bit_xor(F.xxhash64(*joined_df.columns)))
    ((joined_rows, _),) = checksum_df.collect()
    plan_nodes = _walk_plan(checksum_df._jdf.queryExecution().executedPlan())
    join_node = next((node for node in plan_nodes if "Join" in node.nodeName()), None)
    join_subtree = list(_walk_plan(join_node)) if join_node is not None else []

    def get_metric_values(operator: str, name: str) -> list[int]:
        return [
            n.metrics().apply(name).value()
            for n in join_subtree
            if n.nodeName() == operator
        ]

    shuffle_row_counts = get_metric_values("Exchange", "shuffleRecordsWritten")
    return JoinCost(
        join_operator=join_node.nodeName() if join_node is not None else None,
        joined_rows=joined_rows,
        shuffles=len(shuffle_row_counts),
        shuffled_rows=sum(shuffle_row_counts),
        shuffled_bytes=sum(get_metric_values("Exchange", "dataSize")),
        broadcast_rows=sum(get_metric_values("BroadcastExchange", "numOutputRows")),
        broadcast_bytes=sum(get_metric_values("BroadcastExchange", "dataSize")),
    )


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    """Yield an executed plan's operators in pre-order, descending into adaptive query stages."""
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _walk_plan(child)
