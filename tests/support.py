"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.layouts import _walk_plan
from tallyhouse.sources.raw import SCHEMAS, raw_path
from tallyhouse.sources.warehouse import Table, Warehouse


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def _connection(data_dir: str):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(raw_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    return _connection(data_dir).sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (3,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(rows, key=_sort_key)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples. Structs become dicts and maps become lists of pairs."""
    table = _as_arrow(result)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as DuckDB returns for ``sql``."""
    actual = _as_arrow(result)
    expected = run_duckdb(sql, data_dir)
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_rows(actual, collect_sorted_rows(expected))


def assert_stored(warehouse: Warehouse, table: Table, expected: list[tuple]) -> None:
    """Assert that the table has exactly the expected rows, first via SQL, then via ``Warehouse.read``."""
    assert_rows(
        warehouse.spark.sql(f"SELECT * FROM {warehouse.sql_name(table)}"), expected
    )
    assert_rows(warehouse.read(table), expected)


@contextmanager
def stopped_before(
    owner: type, step: str, when: Callable = lambda *_: True
) -> Iterator[None]:
    """Inject a failure before method calls whose arguments satisfy ``when``, and expect it to be raised."""
    original_method = getattr(owner, step)

    def inject_failure(*args):
        if when(*args):
            raise InterruptedError("stopped by the test")
        return original_method(*args)

    with patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, excluding the initial plan from adaptive query execution."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return physical_plan(df)


def shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    plan_nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    exchanges = (node for node in plan_nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def local_path(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def data_files(folder: Folder) -> set[Path]:
    return set(local_path(folder).rglob("part-*.parquet"))
