"""Threshold-based classification of scores into named tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tiers:
    """Tier labels mapped to exclusive lower bounds, plus a default label."""

    above: Mapping[str, float]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.above, self.otherwise)

    def classify(self, score: Column) -> Column:
        """Return the highest tier whose threshold ``score`` exceeds. Nulls get the default."""
        tier = F.lit(self.otherwise)
        for label in sorted(self.above, key=self.above.get):
            tier = F.when(score > self.above[label], label).otherwise(tier)
        return tier
