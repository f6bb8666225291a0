"""Gap filling for sparse time series tables.

Each row is exploded into the periods up to its key's next row, which avoids a calendar join.
Inputs have one row per key and period, so window partitions are bounded by the calendar length.
Periods are integers or dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

type Period = int | date


def periods_between(start: Column, end: Column) -> Column:
    """Return the number of periods (days, for dates) from ``start`` to ``end``."""
    return (end - start).cast("int")


def forward_fill(
    df: DataFrame, keys: Sequence[str], period_col: str, through: Period
) -> DataFrame:
    """Forward-fill each row until its key's next row, or up to ``through`` for the last row.

    Adds ``idle_periods``, which is 0 in the row's original period, and ``is_active``.
    """
    period = F.col(period_col)
    next_period = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    max_offset = periods_between(period, F.coalesce(next_period - 1, F.lit(through)))
    idle_periods = F.col("idle_periods")
    return (
        df.filter(period <= through)
        .withColumn("_reach", max_offset)
        .withColumn("idle_periods", F.explode(F.sequence(F.lit(0), "_reach")))
        .withColumns(
            {period_col: period + idle_periods, "is_active": idle_periods == 0}
        )
        .drop("_reach")
    )


def fill_with_zeros(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    *,
    since: Period | None = None,
    through: Period | None = None,
    step: int = 1,
) -> DataFrame:
    """Return a row per key for every ``step``-th period, zero-filling the measures of added rows.

    Each key's range runs from ``since`` (default: its first row) to ``through`` (default: its
    last row). ``df`` must have no rows outside that range.
    """
    period = F.col(period_col)
    window = Window.partitionBy(*keys).orderBy(period)
    start = F.when(
        F.lag(period).over(window).isNull(), F.coalesce(F.lit(since), period)
    ).otherwise(period)
    end = F.coalesce(F.lead(period).over(window) - step, F.lit(through), period)
    offsets = F.sequence(
        periods_between(period, start), periods_between(period, end), F.lit(step)
    )
    offset = F.col("_offset")
    measure_cols = [name for name in df.columns if name not in (*keys, period_col)]
    return (
        df.withColumn("_offsets", offsets)
        .withColumn("_offset", F.explode("_offsets"))
        .select(
            *keys,
            (period + offset).alias(period_col),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
        )
    )
