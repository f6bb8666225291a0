"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import EXACT_TIME_FORMATS
from tallyhouse.sources.warehouse import Table

LEDGER = Table("ledger", "job string, batch_id bigint")


@dataclass(frozen=True)
class Database:
    """A database that supports standard SQL identity columns, such as PostgreSQL.

    ``properties`` holds the JDBC connection properties, such as the user and password.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: Table, **partitioning: int | str) -> DataFrame:
        """Read a table. For large tables, pass ``DataFrameReader.jdbc``'s partitioning options."""
        properties = dict(self.properties)
        return self.spark.read.jdbc(
            self.url, table.name, properties=properties, **partitioning
        )

    def prepare(self, table: Table) -> None:
        """Create the table if missing, plus the ledger and staging tables for ``append_once``."""
        empty_df = table.no_rows(self.spark)
        self._write(empty_df, table.name, "ignore")
        self._write(LEDGER.no_rows(self.spark), f"{table.name}_ledger", "ignore", "job")
        self._write(
            _with_row_hash(empty_df), f"{table.name}_staging", "overwrite", "row_hash"
        )
        with self._transaction() as statement:
            statement.execute(
                f"ALTER TABLE {table.name}_staging"
                " ADD COLUMN copy_id BIGINT GENERATED BY DEFAULT AS IDENTITY"
            )

    def append_once(
        self, table: Table, df: DataFrame, job_id: UUID, batch_id: int
    ) -> None:
        """Append a job's next batch of distinct rows exactly once, even if the call is retried.

        Executors write to a staging table in parallel, where task retries may leave duplicates.
        A single transaction then inserts the deduplicated rows into the target table and records
        the batch in a ledger. Batches that are already committed are skipped.
        """
        staging = f"{table.name}_staging"
        ledger = f"{table.name}_ledger"
        columns = ", ".join(f'"{name}"' for name in table.schema.names)
        job_ledger_clause = f"{ledger} WHERE \"job\" = '{job_id}'"
        with self._transaction() as statement:
            statement.execute(f"DELETE FROM {staging}")
        self._write(_with_row_hash(table.conform(df)), staging, "append")
        with self._transaction() as statement:
            committed_query = (
                f'SELECT 1 FROM {job_ledger_clause} AND "batch_id" >= {batch_id:d}'
            )
            if statement.executeQuery(committed_query).next():
                return
            statement.execute(
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging}"
                f' WHERE copy_id IN (SELECT MIN(copy_id) FROM {staging} GROUP BY "row_hash")'
            )
            statement.execute(f"DELETE FROM {job_ledger_clause}")
            statement.execute(f"INSERT INTO {ledger} VALUES ('{job_id}', {batch_id:d})")

    def _write(
        self, df: DataFrame, name: str, mode: str, varchar_col: str | None = None
    ) -> None:
        writer = df.write
        if varchar_col:
            # Some databases do not support comparisons on their default string type.
            writer = writer.option(
                "createTableColumnTypes", f"{varchar_col} VARCHAR(64)"
            )
        writer.jdbc(self.url, name, mode, dict(self.properties))

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction. Commit on success and roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "row_hash", F.sha2(F.to_json(F.struct("*"), EXACT_TIME_FORMATS), 256)
    )
