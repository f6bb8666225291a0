"""Storage-independent table definitions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.quality import Rule, enforce_rules


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema, layout, and the data quality rules enforced on every write.

    A table that sets ``bucket_by`` without ``buckets`` is a snapshot table. Its warehouse decides
    whether and how it is bucketed.

    Changes to a ``versioned`` table are atomic. A ``personal`` table is always versioned. It holds
    personal data identified by ``user_id`` and accepts no rows for erased users.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None
    rules: tuple[Rule, ...] = ()
    versioned: bool = False
    personal: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "versioned", self.versioned or self.personal)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from ``df`` by name, cast them and enforce the rules."""
        typed_df = df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
        return enforce_rules(typed_df, self.name, self.rules)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return spark.range(0).select(*nulls).limit(0)

    def bucket_id(self) -> Column:
        """Return an expression for the bucket ID that Spark assigns to a row."""
        return F.pmod(F.hash(*self.bucket_by), self.buckets)


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
