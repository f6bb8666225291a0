"""Shared fixtures: the Spark session and test data with both regular and edge-case rows."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_rows import write_with_edge_case_rows
from tests.support import get_test_data_dir

# The tests run many small jobs, for which the optimising JIT compiler costs more than it saves.
SHORT_RUN_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST and a half-hour offset to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{SHORT_RUN_JVM} -Dderby.system.home={scratch_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of the source tables, each with an extra file of edge-case rows."""
    output_dir = tmp_path_factory.mktemp("data")
    write_with_edge_case_rows(get_test_data_dir("sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and a list of tuples."""

    def create_dataframe(schema_ddl: str, rows):
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_dataframe
