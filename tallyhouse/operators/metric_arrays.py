"""Reduced fact tables: one row per key and month, with an array element for each day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_as_structs


@dataclass(frozen=True)
class MonthlyArrays:
    """Spec for a reduced fact table with ``keys``, ``month_start`` and parallel ``arrays``.

    The input, ``daily``, has one row per key and ``date``, with that day's value in a column named
    after each array. Missing days are set to ``fill``, which may be None.
    """

    keys: tuple[str, ...]
    arrays: tuple[str, ...]
    fill: int | None = 0

    def backfill(self, daily: DataFrame, through: date) -> DataFrame:
        """Build each month's arrays up to its last day or ``through``, whichever is earlier."""
        length = F.day(F.least(F.last_day("month_start"), F.lit(through)))
        fill = F.lit(self.fill)

        def build_array(name: str) -> Column:
            # One simple aggregate per day uses codegen and is much faster than collecting a map.
            values = (
                F.expr(f"max(if(_day = {n}, `{name}`, NULL))") for n in range(1, 32)
            )
            return F.slice(
                F.array(*(F.coalesce(v, fill) for v in values)), 1, length
            ).alias(name)

        return (
            daily.filter(F.col("date") <= through)
            .withColumns(
                {"month_start": F.trunc("date", "month"), "_day": F.day("date")}
            )
            .groupBy(*self.keys, "month_start")
            .agg(*map(build_array, self.arrays))
        )

    def step(
        self, stored: DataFrame, daily: DataFrame, day: date, days_stored: int = 0
    ) -> DataFrame:
        """Return all rows for the month of ``day``, with that day's array element updated.

        The element is set by position rather than appended, so loading a day is idempotent. Arrays
        are never truncated and are padded to at least ``days_stored`` elements.
        """
        month_start = day.replace(day=1)
        month_df = stored.filter(F.col("month_start") == month_start)
        day_df = daily.filter(F.col("date") == day)
        min_length = F.lit(max(day.day, days_stored))
        old, new = F.col("_old"), F.col("_new")

        def update_array(name: str) -> Column:
            def get_day_value(n: Column) -> Column:
                value = F.when(n == day.day, new[name]).otherwise(
                    F.get(old[name], n - 1)
                )
                return F.coalesce(value, F.lit(self.fill))

            days = F.sequence(F.lit(1), F.greatest(min_length, F.array_size(old[name])))
            return F.transform(days, get_day_value).alias(name)

        return join_as_structs(self.keys, "full", _old=month_df, _new=day_df).select(
            *self.keys,
            F.lit(month_start).alias("month_start"),
            *map(update_array, self.arrays),
        )


def first_non_null_date(array_col: str) -> Column:
    """Return the date of an array's first non-null element."""
    position = F.array_position(F.transform(array_col, F.isnotnull), True).cast("int")
    return F.when(position > 0, F.date_add("month_start", position - 1))


def compute_daily_totals(
    df: DataFrame, keys: Sequence[str], array_col: str
) -> DataFrame:
    """Sum arrays of any length element-wise, returning ``value`` per ``keys`` and ``date``."""
    return (
        df.select(
            *keys, "month_start", F.posexplode(array_col).alias("_offset", "value")
        )
        .groupBy(*keys, F.date_add("month_start", "_offset").alias("date"))
        .agg(F.sum("value").alias("value"))
    )


def sum_days(
    df: DataFrame,
    keys: Sequence[str],
    array_col: str,
    days: Mapping[str, int],
    fill: int | None = 0,
) -> DataFrame:
    """Sum each selected day of the month into a named column, without exploding the arrays.

    The sum defaults to ``fill`` when all of a day's elements are missing.
    """
    sums = (
        F.coalesce(F.sum(F.get(array_col, day - 1)), F.lit(fill)).alias(name)
        for name, day in days.items()
    )
    return df.groupBy(*keys).agg(*sums)


def profile_array_lengths(df: DataFrame, array_col: str) -> DataFrame:
    """Count rows per ``month_start`` and ``array_length``. A valid month has only one length."""
    grouped = df.groupBy("month_start", F.array_size(array_col).alias("array_length"))
    return grouped.agg(F.count("*").alias("row_count"))


def find_misaligned_months(profile: DataFrame) -> DataFrame:
    """Return months with inconsistent array ``lengths``, given ``profile_array_lengths`` output."""
    lengths = F.sort_array(F.collect_list("array_length")).alias("lengths")
    return profile.groupBy("month_start").agg(lengths).filter(F.size("lengths") > 1)
