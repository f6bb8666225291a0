"""Calculations over ordered rows that avoid sorting an entire group in one task.

A window partitioned by a key sends all rows for that key to one task. These operators instead
range-partition the rows into blocks of roughly equal size, process each block, and combine the
results using a one-row summary per block. ``order`` must uniquely identify rows, because ties
end up in the same block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.scratch import checkpoint, stage

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
ROW_IN_BLOCK_MASK = (1 << 33) - 1


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())


def _with_preceding_block_aggregate(
    blocks: DataFrame, agg_func: Callable[..., Column], value: Column
) -> DataFrame:
    """Add ``_earlier``, the result of ``agg_func`` over ``value`` in all preceding blocks.

    The window and the broadcast only handle one row per shuffle partition.
    """
    preceding = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        blocks.groupBy("_block")
        .agg(agg_func(value).alias("_own"))
        .select("_block", agg_func("_own").over(preceding).alias("_earlier"))
    )
    return blocks.join(F.broadcast(prefix_aggregates), "_block")


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    row_in_block = F.monotonically_increasing_id().bitwiseAND(ROW_IN_BLOCK_MASK) + 1
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same blocks.
    blocks = checkpoint(
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn("_row", row_in_block)
    )
    row_number = F.zeroifnull("_earlier") + F.col("_row")
    return _with_preceding_block_aggregate(blocks, F.sum, F.lit(1)).select(
        row_number.alias(output_col), *df.columns
    )


def with_preceding_max(
    df: DataFrame, order: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows, or null for the first row."""
    preceding = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = _with_preceding_block_aggregate(
        checkpoint(_range_partition(df, order)), F.max, F.col(value)
    )
    preceding_max = F.greatest("_earlier", F.max(value).over(preceding))
    return blocks.select(*df.columns, preceding_max.alias(output_col))


def with_preceding_sum(
    df: DataFrame, key: str, order: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over each key's preceding rows. Null keys are treated as equal.

    Only a block's first key can have rows in earlier blocks, so one row per block is broadcast.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    sum_in_block = F.sum(value).over(
        preceding.partitionBy(key, "_block").orderBy(*order)
    )
    blocks = stage(
        _range_partition(df, [key, *order]).withColumn("_within", sum_in_block)
    )
    prefix_sum = F.sum("_own").over(preceding.partitionBy("_key").orderBy("_number"))
    block_offsets = (
        blocks.groupBy(F.col("_block").alias("_number"), F.col(key).alias("_key"))
        .agg(F.sum(value).alias("_own"))
        .withColumn("_earlier", prefix_sum)
        .filter(F.isnotnull("_earlier"))
    )
    join_condition = (F.col("_block") == F.col("_number")) & F.col(key).eqNullSafe(
        F.col("_key")
    )
    total = F.zeroifnull("_earlier") + F.zeroifnull("_within")
    joined = blocks.join(F.broadcast(block_offsets), join_condition, "left")
    return joined.select(*df.columns, total.alias(output_col))


def compute_max_rolling_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    condition: Column,
    window_size: int,
    page_size: int = 10_000,
) -> DataFrame:
    """Return ``num_rows`` and ``best``, the maximum rolling count of matching rows, per key.

    Rows matching ``condition`` are counted over ``window_size`` consecutive rows. The rows are
    numbered and processed in pages, each of which includes the preceding ``window_size - 1`` rows.
    """
    match_flag = F.when(condition, 1).otherwise(0).alias("_met")
    position = F.col("_position")
    first_page, last_page = (
        F.floor((position + n) / page_size) for n in (0, window_size - 1)
    )
    window = (
        Window.partitionBy(key, "_page")
        .orderBy(position)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        with_global_row_number(
            df.select(key, *order, match_flag), [key, *order], "_position"
        )
        .withColumn("_page", F.explode(F.sequence(first_page, last_page)))
        .withColumn("_count", F.sum("_met").over(window))
        .groupBy(key)
        .agg(
            F.count_if(F.col("_page") == first_page).alias("num_rows"),
            F.max("_count").alias("best"),
        )
    )


def compute_longest_streak(
    df: DataFrame, key: str, order: Sequence[str], condition: Column
) -> DataFrame:
    """Return ``num_rows`` and the ``longest`` streak of rows matching ``condition``, per key."""
    miss_flag = F.when(condition, 0).otherwise(1).alias("_missed")
    run_id = F.sum("_missed").over(Window.partitionBy(key, "_block").orderBy(*order))
    runs = (
        _range_partition(df.select(key, *order, miss_flag), [key, *order])
        .withColumn("_run", run_id)
        .groupBy(key, "_block", "_run")
        .agg(
            F.count("*").alias("_rows"),
            F.count_if(F.col("_missed") == 0).alias("_length"),
        )
    )
    summary = F.struct(
        F.sum("_rows").alias("num_rows"),
        F.sum(F.when(F.col("_run") == 0, F.col("_length")).otherwise(0)).alias(
            "opening"
        ),
        F.max_by("_length", "_run").alias("closing"),
        F.max("_length").alias("longest"),
    )
    sorted_summaries = F.sort_array(F.collect_list(F.struct("_block", "_summary")))[
        "_summary"
    ]
    zero = F.lit(0).cast("bigint")
    initial = F.struct(
        zero.alias("num_rows"), zero.alias("closing"), zero.alias("longest")
    )
    return (
        runs.groupBy(key, "_block")
        .agg(summary.alias("_summary"))
        .groupBy(key)
        .agg(
            F.aggregate(sorted_summaries, initial, _merge_streak_summaries).alias(
                "_whole"
            )
        )
        .select(key, "_whole.num_rows", "_whole.longest")
    )


def _merge_streak_summaries(so_far: Column, block: Column) -> Column:
    """Merge the next block into the accumulated summary, joining streaks across the boundary."""
    boundary_streak = so_far["closing"] + block["opening"]
    all_rows_match = block["opening"] == block["num_rows"]
    return F.struct(
        (so_far["num_rows"] + block["num_rows"]).alias("num_rows"),
        F.when(all_rows_match, boundary_streak)
        .otherwise(block["closing"])
        .alias("closing"),
        F.greatest(so_far["longest"], block["longest"], boundary_streak).alias(
            "longest"
        ),
    )
