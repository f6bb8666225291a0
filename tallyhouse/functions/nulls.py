"""Null-check predicates."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(lambda acc, name: acc & F.isnotnull(name), columns, F.lit(True))
