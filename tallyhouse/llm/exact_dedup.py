"""Exact deduplication that handles hot keys before the shuffle.

Misra-Gries summaries identify candidate hot digests. These are recounted exactly and the ids to
keep are broadcast, so their duplicates are resolved map-side. All other digests are rare enough
for a regular shuffle.

Texts are duplicates if their SHA-256 digests match after lower-casing A-Z. Null is treated as
empty. Among duplicates, the row with the largest ``doc_id`` is kept; null ids sort lowest.
Texts are hashed in full regardless of length, and empty input produces no rows.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import null_to_empty, prefilter_by_ids
from tallyhouse.llm.tasks import (
    Columns,
    make_arrow_udf,
    keep,
    map_partitions,
    rows_to_columns,
)
from tallyhouse.llm.words import get_string_buffers
from tallyhouse.operators.joins import attach

MAX_COUNTERS = 4096


def find_duplicate_groups(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Identical rows each count towards ``group_size`` and produce identical output. Other columns
    of ``docs`` are ignored.
    """
    digests = keep(docs.select("doc_id", _text_digest(docs.sparkSession)))
    return _with_group_stats(
        digests, aggregate_hot_digests(digests, max_counters)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns regardless of their names.

    Ties on text and ``doc_id`` are broken by a hash of the full row. Duplicates are detected from
    digests alone, so only rows that may have a duplicate are shuffled.
    """
    digest = _text_digest(docs.sparkSession)
    digests = keep(docs.select("doc_id", digest))
    hot_digests = aggregate_hot_digests(digests, max_counters)
    duplicate_ids = keep(
        _with_group_stats(digests, hot_digests)
        .filter(F.col("group_size") > 1)
        .select("doc_id")
    )
    full_rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    candidate_rows, unique_rows = prefilter_by_ids(full_rows, duplicate_ids, "doc_id")

    hashed_rows = candidate_rows.select("doc_id", digest, "row")
    eligible_rows = hashed_rows.join(F.broadcast(hot_digests), "digest", "left").filter(
        F.isnull("group_size") | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    dedup_window = Window.partitionBy("digest").orderBy(
        F.desc_nulls_last("doc_id"), F.xxhash64(F.col("row").cast("string"))
    )
    ranked = eligible_rows.withColumn("rank", F.row_number().over(dedup_window))
    return (
        ranked.filter(F.col("rank") == 1)
        .select("row.*")
        .union(unique_rows.select("row.*"))
    )


def aggregate_hot_digests(digests: DataFrame, max_counters: int) -> DataFrame:
    """Compute the exact ``keep_id`` and ``group_size`` of up to ``max_counters`` duplicated digests.

    Each summary undercounts by less than ``1 / max_counters`` of its rows, and the same bound holds
    for their sum. Every digest with at least twice that share is therefore included.
    """

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), max_counters
        )
        yield rows_to_columns(summary.items())

    candidates = (
        map_partitions(
            digests.select("digest"),
            summarise_partition,
            "digest binary, estimate bigint",
        )
        .groupBy("digest")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(F.desc("estimate"), "digest")
        .limit(max_counters)
    )
    exact_stats = _aggregate_digests(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return keep(exact_stats.filter(F.col("group_size") > 1))


def misra_gries(batches: Iterable[Iterable], max_counters: int) -> Counter:
    """Return lower bounds on the counts of heavy hitters, using at most ``max_counters`` entries."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > max_counters:
            decrement = sorted(summary.values(), reverse=True)[max_counters]
            summary = Counter(
                {value: n - decrement for value, n in summary.items() if n > decrement}
            )
    return summary


def _with_group_stats(digests: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size``, broadcasting ``hot_digests`` and shuffling the rest."""
    joined = digests.join(F.broadcast(hot_digests), "digest", "left")
    hot_rows = joined.filter(F.isnotnull("group_size"))
    cold_rows = joined.filter(F.isnull("group_size")).select(*digests.columns)
    return hot_rows.unionByName(
        attach(cold_rows, _aggregate_digests(cold_rows), ["digest"])
    )


def _aggregate_digests(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _text_digest(spark: SparkSession) -> Column:
    """Return the SHA-256 digest of ``text`` after lower-casing A-Z.

    Spark can only do ASCII-only lower-casing with ``translate``, which is much slower than Arrow.
    """

    def hash_texts(texts: pa.Array) -> Columns:
        data, offsets = get_string_buffers(pc.ascii_lower(texts))
        return [
            [
                hashlib.sha256(data[start:end]).digest()
                for start, end in pairwise(offsets)
            ]
        ]

    return make_arrow_udf(spark, hash_texts, "digest binary")(null_to_empty())[
        "digest"
    ].alias("digest")
