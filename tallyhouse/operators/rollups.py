"""Single-pass aggregation at multiple levels using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_COLUMN = "aggregation_level"


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each named grouping set. Columns outside a row's grouping set are null.

    ``aggregation_level`` holds the set's name, distinguishing those nulls from nulls in the data.
    """
    columns = list(dict.fromkeys(name for level in levels.values() for name in level))

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in level
        )

    labels = (
        F.when(F.grouping_id() == grouping_id(level), name)
        for name, level in levels.items()
    )
    grouped = df.groupingSets([list(level) for level in levels.values()], *columns)
    totals = grouped.agg(F.coalesce(*labels).alias(LEVEL_COLUMN), *measures)
    return totals.select(LEVEL_COLUMN, *totals.drop(LEVEL_COLUMN).columns)
