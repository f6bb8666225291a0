"""Join, union and upsert operators designed for skewed data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null

BROADCAST_LIMIT_BYTES = 256 * 2**20
HASH_ENTRY_BYTES = 64
# Bloom filter sizing: the maximum number of 64-bit words, and the number of bits set per key.
FILTER_WORDS = 2**21
BITS_PER_KEY = 3

type Merge = Callable[[Column, Column], Column]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows``, whose join keys may be skewed. Null keys never match.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution can split
    a hot key across tasks, but only when both sides come directly from a shuffle, which a lookup
    aggregated by the same key does not. Each key is therefore compared as ``greatest(key, key)``,
    which has the same value but forces a shuffle on both sides.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if how == "inner":
        rows = rows.filter(all_not_null(*keys))
    lookup = lookup.filter(all_not_null(*keys)).withColumnsRenamed(aliases)
    condition = [
        F.greatest(key, key) == F.greatest(alias, alias)
        for key, alias in aliases.items()
    ]
    return rows.join(lookup, condition, how).drop(*aliases.values())


def attach_to_stream(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    lanes: int = 32,
) -> DataFrame:
    """Left-join a static lookup to a stream, where Spark does not handle skew automatically.

    The lookup is broadcast if it fits. Otherwise the join is salted: the lookup is replicated
    ``lanes`` times, and each stream row gets a salt from the hash of ``spread_by``.
    """
    if fits_broadcast(lookup, broadcast_limit):
        return rows.join(F.broadcast(lookup), key, "left")
    salted = rows.withColumn("_lane", F.pmod(F.hash(spread_by), lanes))
    replicated = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    )
    return salted.join(replicated, [key, "_lane"], "left").drop("_lane")


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join a dimension, using a broadcast join if it fits and a shuffle join otherwise."""
    if fits_broadcast(dimension, broadcast_limit):
        return rows.join(F.broadcast(dimension), key, "left")
    return attach(rows, dimension, [key], "left")


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the estimated broadcast size of ``rows`` is at most ``max_bytes``."""
    _, size_bytes = estimate_broadcast_size(rows)
    return size_bytes <= max_bytes


def estimate_broadcast_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and a conservative estimate of the hash table size in bytes."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + HASH_ENTRY_BYTES
    return tuple(rows.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def join_as_structs(
    keys: Sequence[str], how: str = "inner", **sides: DataFrame
) -> DataFrame:
    """Join two DataFrames, wrapping each side in a struct column named after its argument.

    An unmatched side is a null struct, which distinguishes it from a row of null values.
    """
    left, right = (
        df.select(*keys, F.struct(*df.columns).alias(name))
        for name, df in sides.items()
    )
    return left.join(right, list(keys), how)


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches with ``build_side`` and definite non-matches.

    ``rows`` is not shuffled, and only the possible matches need to be joined. The broadcast Bloom
    filter has a bounded size, so many millions of keys only raise its false positive rate. Both
    inputs are read twice.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), FILTER_WORDS).alias(
        "_word"
    )
    mask = F.lit(0)
    for n in range(BITS_PER_KEY):
        bit_index = F.pmod(F.shiftright(key_hash, 6 * n), 64).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom = build_side.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bloom), "_word", "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.filter(is_set).select(*rows.columns), probed.filter(~is_set).select(
        *rows.columns
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    on_conflict: Mapping[str, Merge],
) -> DataFrame:
    """Upsert ``updates`` into ``target``. Keys must be unique in each input.

    ``on_conflict`` maps a column name to a function that merges its existing and new values.
    Columns not listed keep the existing value.
    """
    old, new = F.col("_old"), F.col("_new")

    def merge_column(name: str) -> Column:
        merged = (
            on_conflict[name](old[name], new[name])
            if name in on_conflict
            else old[name]
        )
        return (
            F.when(new.isNull(), old[name])
            .when(old.isNull(), new[name])
            .otherwise(merged)
        )

    joined = join_as_structs(keys, "full", _old=target, _new=updates)
    return joined.select(
        *(c if c in keys else merge_column(c).alias(c) for c in target.columns)
    )
