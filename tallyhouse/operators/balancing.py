"""Repartition rows by the estimated memory needed to sort them.

Spark sizes tasks by compressed bytes, in storage or in a shuffle. The sort that precedes a sorted
or partitioned write needs many times that, and more still if rows fan out before the sort.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TARGET_TASK_BYTES = 256 * 2**20
# Minimum task size when increasing parallelism to use idle cores.
MIN_TASK_BYTES = 64 * 2**20
# Sort memory overhead per row and per field, excluding string contents.
ROW_OVERHEAD_BYTES = 48
FIELD_BYTES = 12


def estimate_sort_bytes(schema: StructType) -> Column:
    """Estimate the sort memory per row in bytes, excluding the contents of nested columns."""
    string_cols = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    fixed_bytes = F.lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(schema)).cast("bigint")
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), fixed_bytes
    )


@dataclass(frozen=True)
class Workload:
    """A DataFrame of ``rows`` with its byte ``sizes`` per value of the ``group`` column.

    Sizes are collected to the driver, so the column should have low cardinality, such as a date.
    """

    rows: DataFrame
    group: str
    sizes: pa.Table

    @classmethod
    def measure(cls, df: DataFrame, group_col: str, row_bytes: Column) -> "Workload":
        """Sum ``row_bytes``, which must be positive, per group in a single pass."""
        sizes = df.groupBy(F.col(group_col).alias("_group")).agg(
            F.sum(row_bytes).alias("_bytes")
        )
        return cls(
            df, group_col, sizes.toArrow().sort_by("_group", null_placement="at_start")
        )

    @property
    def total_bytes(self) -> int:
        return sum(self.sizes["_bytes"].to_pylist())

    def dealt(self, hash_cols: Sequence[str]) -> DataFrame:
        """Range-partition by group into balanced partitions of up to about ``TARGET_TASK_BYTES``.

        Sorted groups get consecutive byte ranges, and the total range is split evenly. A row's
        offset within its group comes from hashing ``hash_cols``, so a large group spans as many
        partitions as it needs.
        """
        spark = self.rows.sparkSession
        *starts, total = accumulate(self.sizes["_bytes"].to_pylist(), initial=0)
        if not total:
            return self.rows
        parallelism = min(
            spark.sparkContext.defaultParallelism, total // MIN_TASK_BYTES
        )
        num_tasks = max(math.ceil(total / TARGET_TASK_BYTES), parallelism)
        group_ranges = spark.createDataFrame(
            self.sizes.append_column("_start", pa.array(starts))
        )
        offset = F.zeroifnull(
            F.col("_start") + F.pmod(F.xxhash64(*hash_cols), "_bytes")
        )
        join_condition = F.col(self.group).eqNullSafe(F.col("_group"))
        return (
            self.rows.join(F.broadcast(group_ranges), join_condition, "left")
            .select(
                *self.rows.columns,
                (offset / total * num_tasks).cast("int").alias("_task")
            )
            .repartitionById(num_tasks, "_task")
            .drop("_task")
        )
