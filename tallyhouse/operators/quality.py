"""Data quality rules that can be audited or enforced, and checks for duplicate and orphan keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.nulls import all_not_null


class DataQualityError(Exception):
    """Raised when data violates a table's declared schema or rules."""


@dataclass(frozen=True)
class NotNull:
    """Require the column to be non-null. Empty strings are allowed."""

    column: str
    name = "not_null"

    def broken(self) -> Column:
        return F.isnull(self.column)

    def violations(self) -> Column:
        return F.count_if(self.broken())


@dataclass(frozen=True)
class AcceptedValues:
    """Require every non-null value in the column to be one of ``values``."""

    column: str
    values: tuple[object, ...]
    name = "allowed_values"

    def broken(self) -> Column:
        return F.isnotnull(self.column) & ~F.col(self.column).isin(*self.values)

    def violations(self) -> Column:
        return F.count_if(self.broken())


@dataclass(frozen=True)
class Unique:
    """Require rows to be unique on ``columns``. As in SQL, keys containing a null are exempt."""

    columns: tuple[str, ...]
    name = "unique"

    @property
    def column(self) -> str:
        return ", ".join(self.columns)

    def broken(self) -> Column:
        key_count = F.count("*").over(Window.partitionBy(*self.columns))
        return all_not_null(*self.columns) & (key_count > 1)

    def violations(self) -> Column:
        return F.count_if(all_not_null(*self.columns)) - F.count_distinct(*self.columns)


type Rule = NotNull | AcceptedValues | Unique


def primary_key(*columns: str) -> tuple[Rule, ...]:
    """Return the not-null and uniqueness rules for a primary key on ``columns``."""
    return (*map(NotNull, columns), Unique(columns))


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """The first of ``rules`` that a row breaks, as in ``not_null(host)``. Null for a sound row."""
    return F.coalesce(
        *(F.when(rule.broken(), f"{rule.name}({rule.column})") for rule in rules)
    )


def audit(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Count the violations of every rule in one pass. Returns one row per rule."""
    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("checked_rows"),
            rule.violations().alias("violations"),
        )
        for rule in rules
    ]
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("violations") == 0)


def require_passed(report: DataFrame) -> None:
    """Raise a ``DataQualityError`` listing the failed rules in an ``audit`` report, if any."""
    failures = [
        f"{row.table_name} breaks {row.rule}({row.column_name}) in {row.violations} rows"
        for row in report.filter(~F.col("passed")).collect()
    ]
    if failures:
        raise DataQualityError("; ".join(failures))


def enforce_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Return ``df`` with an assertion that fails the consuming job if a row violates a rule.

    The check runs lazily as part of that job, which avoids computing the rows twice.
    """
    if not rules:
        return df
    violated = F.col("_broken")
    assertion = F.assert_true(
        violated.isNull(), F.concat(F.lit(f"{table_name} breaks "), violated)
    )
    checked = df.withColumn("_broken", first_violated_rule(rules))
    return checked.filter(assertion.isNull()).drop("_broken")


def validate_schema(
    df: DataFrame, table_name: str, expected_schema: StructType
) -> None:
    """Raise a ``DataQualityError`` if an expected column is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise DataQualityError(f"{table_name}: {'; '.join(mismatches)}")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return non-null keys in ``facts`` missing from ``dimension``, with their ``row_count``."""
    fact_keys = (
        facts.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    # Avoid an anti join: Spark would push it below the aggregate, where the keys are still skewed.
    dimension_keys = dimension.select(key).distinct().withColumn("_known", F.lit(True))
    return (
        fact_keys.join(dimension_keys, key, "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )
