"""Python UDFs for SQL lookups that cannot be expressed with a table or built-in Spark function."""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.shipping import ship_package


def register_lookup(
    spark: SparkSession,
    name: str,
    lookup: Callable[[Any], Any],
    return_type: str,
    cache_size: int = 100_000,
) -> None:
    """Register ``lookup`` as the SQL function ``name(value)`` for batch and streaming queries.

    Values are passed to Python in Arrow batches. Each task calls ``lookup`` once per distinct value
    and keeps ``cache_size`` results in an LRU cache, so a hot key costs no more than a rare one.
    Null input returns null without calling ``lookup``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def lookup_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_lookup = lru_cache(cache_size)(lookup)
        for batch in batches:
            encoded = batch.dictionary_encode()
            results = [cached_lookup(value) for value in encoded.dictionary.to_pylist()]
            yield pa.array(results, arrow_type).take(encoded.indices)

    ship_package(spark)
    spark.udf.register(name, F.arrow_udf(lookup_batches, return_type))
