"""Test statistics computed from counts and sample summaries. Undefined results are null."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Sample(NamedTuple):
    """Summary statistics of a sample, as column expressions."""

    size: Column
    mean: Column
    variance: Column

    @classmethod
    def of(cls, values: Column) -> "Sample":
        """Build aggregate expressions that summarise the non-null ``values``."""
        return cls(F.count(values), F.avg(values), F.var_samp(values))


def proportion_z_score(count: Column, total: Column, proportion: Column) -> Column:
    """Return the z-score of ``count`` out of ``total`` against the expected ``proportion``."""
    return F.try_divide(
        count - total * proportion, F.sqrt(total * proportion * (1 - proportion))
    )


def welch_t(control: Sample, test: Sample) -> Column:
    """Return Welch's t-statistic for the test mean minus the control mean."""
    squared_stderr = sum(
        F.try_divide(sample.variance, sample.size) for sample in (control, test)
    )
    return F.try_divide(test.mean - control.mean, F.sqrt(squared_stderr))


def two_proportion_z(control: Sample, test: Sample) -> Column:
    """Return the pooled z-statistic for the test rate minus the control rate of 0/1 samples."""
    successes = control.mean * control.size + test.mean * test.size
    pooled_rate = F.try_divide(successes, control.size + test.size)
    variance = pooled_rate * (1 - pooled_rate)
    return welch_t(
        control._replace(variance=variance), test._replace(variance=variance)
    )
