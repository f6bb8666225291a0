"""A/B experiments: assigning units to variants and comparing the variants."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.statistics import Sample, proportion_z_score

BUCKETS = 10_000
# Sample ratio mismatch (SRM) threshold, with a false positive rate of 1 in 1,000 experiments.
SRM_Z_THRESHOLD = 3.29


@dataclass(frozen=True)
class Experiment:
    """An experiment's traffic allocation and parameters.

    ``shares`` maps each variant to its fraction of the units. ``defaults`` holds the default
    value of every parameter, and ``parameters`` holds the per-variant overrides.
    """

    name: str
    shares: Mapping[str, float]
    parameters: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        shares = self.shares.values()
        if not math.isclose(sum(shares), 1) or min(shares) < 0:
            raise ValueError(
                f"The shares of {self.name} must be at least 0 and add up to 1"
            )
        for variant, values in self.parameters.items():
            if variant not in self.shares or not values.keys() <= self.defaults.keys():
                raise ValueError(
                    f"{variant} needs a share, and each of its parameters a default"
                )

    def bucket(self, unit_col: str) -> Column:
        """Hash the experiment name and unit id to a deterministic bucket from 0 to 9,999."""
        digest = F.md5(F.concat(F.lit(f"{self.name}:"), F.col(unit_col).cast("string")))
        return (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS
        ).cast("int")

    def assign(self, units: DataFrame, unit_col: str) -> DataFrame:
        """Add ``experiment``, ``bucket``, ``variant`` and a column for each parameter."""
        limits = zip(self.shares, accumulate(self.shares.values()), strict=True)
        variant = F.coalesce(
            *(
                F.when(F.col("bucket") < round(limit * BUCKETS), name)
                for name, limit in limits
            )
        )
        return (
            units.withColumns(
                {"experiment": F.lit(self.name), "bucket": self.bucket(unit_col)}
            )
            .withColumn("variant", variant)
            .withColumns({name: self._parameter(name) for name in self.defaults})
        )

    def sample_ratio(self, units: DataFrame) -> DataFrame:
        """Check for sample ratio mismatch by comparing each variant's actual and planned share.

        A mismatch means that units were lost unevenly, so the measured lift cannot be trusted.
        """

        def check_variant(variant: str, share: float) -> Column:
            count = F.count_if(F.col("variant") == variant)
            total = F.count("*")
            z_score = proportion_z_score(count, total, F.lit(float(share)))
            return F.struct(
                F.lit(variant).alias("variant"),
                count.alias("num_units"),
                F.lit(float(share)).alias("planned_share"),
                F.try_divide(count, total).alias("actual_share"),
                z_score.alias("statistic"),
                (F.abs(z_score) > SRM_Z_THRESHOLD).alias("is_mismatched"),
            )

        checks = F.array(*starmap(check_variant, self.shares.items()))
        return units.agg(checks.alias("rows")).select(F.inline("rows"))

    def _parameter(self, name: str) -> Column:
        overrides = (
            F.when(F.col("variant") == variant, F.lit(values[name]))
            for variant, values in self.parameters.items()
            if name in values
        )
        return F.coalesce(*overrides, F.lit(self.defaults[name]))


def compare_variants(
    units: DataFrame,
    metrics: Mapping[str, Callable[[Sample, Sample], Column]],
    control_variant: str = "control",
    test_variant: str = "test",
) -> DataFrame:
    """Return one row per metric with both variants' size and mean, the lift and a test statistic.

    ``units`` has one row per unit, with its ``variant``. ``metrics`` maps each metric column to
    its test statistic function, such as ``welch_t``. All metrics are computed in one pass.
    """

    def compare_metric(metric: str) -> Column:
        control_sample, test_sample = (
            Sample.of(F.when(F.col("variant") == variant, F.col(metric).cast("double")))
            for variant in (control_variant, test_variant)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            control_sample.size.alias("control_users"),
            test_sample.size.alias("test_users"),
            control_sample.mean.alias("control_mean"),
            test_sample.mean.alias("test_mean"),
            (F.try_divide(test_sample.mean, control_sample.mean) - 1).alias("lift"),
            metrics[metric](control_sample, test_sample).alias("statistic"),
        )

    return units.agg(F.array(*map(compare_metric, metrics)).alias("rows")).select(
        F.inline("rows")
    )
