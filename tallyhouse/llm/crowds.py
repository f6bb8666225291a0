"""Resolve most pairs in a skewed group of n-gram sets without pairwise comparison.

Skew has two causes. Near duplicates of one text are all close to a centroid, which proves that
they are linked. Pages from one template share a bucket because of their boilerplate, and their
exclusive n-grams prove that they are not linked. Both checks are exact and linear in the group
size. The choice of centroid affects how much work is pruned, but never the result.
Sets that neither check resolves are verified in ``families``.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import majority_ngrams, ngram_sets, pairwise_jaccard
from tallyhouse.llm.tasks import Columns, keep, map_partitions, map_texts
from tallyhouse.operators.joins import attach, union_by_name
from tallyhouse.operators.ranking import top_k_per_key

CENTROID_SAMPLE_SIZE = 9
MEMBER_COLUMNS = ["set_id", "copies", "ngrams", "core", "crowds"]
CENTROID_DIFF_SCHEMA = """
    set_id bigint, copies bigint, ngrams bigint, core bigint, crowds array<bigint>,
    centre_ngrams int, extras array<bigint>, missing array<bigint>"""


class SkewedSets(NamedTuple):
    """Sets from skewed groups, split by link status. Every DataFrame has a ``set_id``.

    ``cores`` are near their centroid and have ``copies`` and ``core``. ``loners`` are not linked to
    any other skewed set and have ``crowds``. ``families`` holds all sets except ``loners``, with
    ``copies``, ``ngrams``, ``core``, a ``near`` flag and their ``differences`` from the centroid.
    """

    cores: DataFrame
    loners: DataFrame
    families: DataFrame


def split_skewed_sets(
    skewed_sets: DataFrame, ngram: int, threshold: float, all_linked: bool
) -> SkewedSets:
    """Classify sets by their similarity to their core's centroid.

    The input must have ``MEMBER_COLUMNS`` and ``text``. With ``all_linked``, a core's sets must be
    pairwise linked, so each must be less than half the allowed distance from the centroid.
    Otherwise they only need to share a cluster, so a link to a centroid that is itself a member
    is enough.
    """
    centroids = keep(
        _compute_centroids(skewed_sets, ngram, among_members=not all_linked)
    )
    diffs = keep(_with_centroid_diff(attach(skewed_sets, centroids, ["core"]), ngram))
    extra_count = F.size("extras")
    similarity = (F.col("ngrams") - extra_count) / (
        F.col("centre_ngrams") + extra_count
    )
    is_near = similarity >= (
        math.nextafter((1 + threshold) / 2, 2) if all_linked else threshold
    )

    outliers = diffs.filter(~is_near).join(
        _count_exclusive_ngrams(diffs, centroids), "set_id"
    )
    max_similarity = (F.col("ngrams") - F.col("private")) / F.col("ngrams")
    isolated_sets = keep(
        outliers.filter(max_similarity < threshold).select("set_id", "crowds")
    )
    differences = F.concat("extras", "missing").alias("differences")
    families = diffs.join(isolated_sets, "set_id", "left_anti").select(
        "set_id", "copies", "ngrams", "core", is_near.alias("near"), differences
    )
    return SkewedSets(
        diffs.filter(is_near).select("set_id", "copies", "core"),
        isolated_sets,
        families,
    )


def _compute_centroids(
    skewed_sets: DataFrame, ngram: int, among_members: bool
) -> DataFrame:
    """Compute each core's centroid as the majority n-grams of a small sample.

    With ``among_members``, use the sampled set most similar to that majority instead.
    """

    def compute_centroid(texts: pa.Array) -> np.ndarray:
        sets = ngram_sets(texts, ngram)
        majority = majority_ngrams(sets)
        centroid = (
            sets[pairwise_jaccard(sets, [majority]).argmax()]
            if among_members
            else majority
        )
        return centroid.view(np.int64)

    def compute_partition_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["core"],
                [compute_centroid(sample.values) for sample in batch["voters"]],
            ]

    sampled_sets = top_k_per_key(
        skewed_sets, ["core"], [F.xxhash64("set_id")], CENTROID_SAMPLE_SIZE
    )
    samples_by_core = sampled_sets.groupBy("core").agg(
        F.collect_list("text").alias("voters")
    )
    return map_partitions(
        samples_by_core,
        compute_partition_centroids,
        "core bigint, centre array<bigint>",
    )


def _with_centroid_diff(members: DataFrame, ngram: int) -> DataFrame:
    """Replace each ``text`` with its ``extras`` and ``missing`` n-grams relative to ``centre``."""

    def compute_diffs(batch: pa.RecordBatch) -> Columns:
        sets = [grams.view(np.int64) for grams in ngram_sets(batch["text"], ngram)]
        centroids = [centroid.values.to_numpy() for centroid in batch["centre"]]
        set_diff = partial(np.setdiff1d, assume_unique=True)
        extras = list(map(set_diff, sets, centroids))
        missing = list(map(set_diff, centroids, sets))
        return [
            *batch.select(MEMBER_COLUMNS).columns,
            batch["centre"].value_lengths(),
            extras,
            missing,
        ]

    return map_texts(members, compute_diffs, CENTROID_DIFF_SCHEMA)


def _count_exclusive_ngrams(diffs: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count the n-grams unique to each set. Centroid n-grams always count as shared."""
    occurrences = union_by_name(
        diffs.select("set_id", F.explode("extras").alias("gram")),
        centroids.select(F.explode("centre").alias("gram")),
    )
    ngram_counts = occurrences.groupBy("gram").agg(
        F.count("*").alias("uses"), F.max("set_id").alias("set_id")
    )
    return (
        ngram_counts.filter(F.col("uses") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
