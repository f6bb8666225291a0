"""Corpus table readers, and the null and duplicate handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import keep
from tallyhouse.sources.raw import raw_path

# Maximum Bloom filter size in 64-bit words, regardless of the number of ids.
FILTER_WORDS = 2**22


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(raw_path(data_dir, name))


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def deduplicate_by_id(df: DataFrame, key: str, *value_cols: Column) -> DataFrame:
    """Return ``key`` as a unique, non-null BIGINT, along with ``value_cols``.

    For duplicate ids, the row with the greatest values is kept. Rows with a null id cannot be
    referenced and are dropped. Duplicates are detected from the id column alone, and only rows
    that may be duplicates are shuffled.
    """
    df = df.select(F.col(key).cast("bigint").alias(key), *value_cols).filter(
        F.isnotnull(key)
    )
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1)
    if not duplicate_ids.count():
        return df
    candidates_df, unique_df = prefilter_by_ids(df, keep(duplicate_ids), key)
    max_values = F.max(F.struct(*df.columns[1:])).alias("greatest")
    return (
        candidates_df.groupBy(key)
        .agg(max_values)
        .select(key, "greatest.*")
        .unionByName(unique_df)
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text``, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(docs, "doc_id", null_to_empty())


def prefilter_by_ids(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``ids`` and the rest.

    Only the first DataFrame needs to be joined with the ids. The broadcast is a Bloom filter of
    bounded size, so billions of ids only increase the false positive rate.
    """
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    word_index = F.pmod(F.shiftright(key_hash, 6), FILTER_WORDS).alias("_word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_df = ids.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(mask) != 0
    return joined_df.filter(is_set).select(*df.columns), joined_df.filter(
        ~is_set
    ).select(*df.columns)
