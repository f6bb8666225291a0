"""Daily time series smoothing. The input has one row per series and day, bounding window sizes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DailySeries:
    """Window expressions over the time series identified by ``keys``. They share one shuffle."""

    keys: tuple[str, ...]
    day: str
    value: str

    def total(self) -> Column:
        """Return the sum of the entire series."""
        return F.sum(self.value).over(Window.partitionBy(*self.keys))

    def month_total(self) -> Column:
        """Return the sum of the series for the current row's calendar month."""
        return F.sum(self.value).over(
            Window.partitionBy(*self.keys, F.trunc(self.day, "month"))
        )

    def running_total(self) -> Column:
        """Return the cumulative sum up to and including the current row."""
        return F.sum(self.value).over(Window.partitionBy(*self.keys).orderBy(self.day))

    def rows_back(self, max_lag: int, min_lag: int) -> Column:
        """Sum from ``max_lag`` to ``min_lag`` rows preceding. Returns null for an empty frame."""
        frame = (
            Window.partitionBy(*self.keys)
            .orderBy(self.day)
            .rowsBetween(-max_lag, -min_lag)
        )
        return F.sum(self.value).over(frame)

    def days_back(self, max_lag: int, min_lag: int) -> Column:
        """Sum from ``max_lag`` to ``min_lag`` calendar days preceding. Missing days count as 0."""
        window = Window.partitionBy(*self.keys).orderBy(F.unix_date(self.day))
        frame = window.rangeBetween(-max_lag, -min_lag)
        return F.coalesce(F.sum(self.value).over(frame), F.lit(0))

    def larger_than(self, daily: DataFrame, threshold: float) -> DataFrame:
        """Filter ``daily`` to the series whose total exceeds ``threshold``."""
        with_totals = daily.withColumn("_total", self.total())
        return with_totals.filter(F.col("_total") > threshold).drop("_total")
