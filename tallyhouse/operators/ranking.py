"""Top-k row selection for deduplication and leaderboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_desc_nulls_last(*columns: str) -> list[Column]:
    """Build a descending, nulls-last sort order, using the first occurrence of each column."""
    return [F.desc_nulls_last(name) for name in dict.fromkeys(columns)]


def order_asc_nulls_last(*columns: str) -> list[Column]:
    """Build an ascending, nulls-last sort order, using the first occurrence of each column."""
    return [F.asc_nulls_last(name) for name in dict.fromkeys(columns)]


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered in ``rank_col``. Null keys are treated as equal.

    For ``k`` up to 1,000 Spark applies the limit in every input task before the shuffle, so even
    a hot key sends its reducer at most ``k`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate to the first row per key. Deterministic if ``order`` covers all other columns."""
    return top_k_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def top_k_rows(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the global top ``k`` rows, numbered in ``position``. Each task emits at most ``k``."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")
