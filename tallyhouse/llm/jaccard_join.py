"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Documents with identical n-gram sets are deduplicated and represented by their lowest ``doc_id``.
2. Representatives are shuffled by MinHash band. A bucket's lowest id is its pivot, and buckets with
   the same pivot form a group, so each text is shuffled once per pivot rather than once per band.
3. In a skewed group, the sets close to the centroid form a core. Jaccard distance is a metric, so
   these are all linked and can be counted without pairwise comparison. Sets with too many
   exclusive n-grams to be linked to any other member are pruned from the group. See ``crowds``.
   The rest are compared using their differences from the centroid. See ``families``.
4. All other pairs in a group are verified on their full n-gram sets, each in the first group that
   they share. Large groups are split into blocks and each pair of blocks forms a tile, which bounds
   task size without capping buckets. A tile emits link counts and a spanning forest, not pairs.

Null, empty and blank texts are all duplicates of each other; see ``minhash.ngram_sets`` for short
texts. Long texts are not truncated. Rows sharing a ``doc_id`` are treated as one document with the
maximum of their texts; rows with a null ``doc_id`` are excluded. Empty input produces no rows.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.crowds import split_skewed_sets
from tallyhouse.llm.families import LINK_SCHEMA, compute_family_links, assign_tiles
from tallyhouse.llm.minhash import Banding, ngram_sets, overlaps, pairwise_jaccard
from tallyhouse.llm.tables import get_texts_by_id, prefilter_by_ids
from tallyhouse.llm.tasks import Columns, keep, map_groups, map_texts
from tallyhouse.operators.connectivity import (
    connected_components,
    find_min_connected_nodes,
)
from tallyhouse.operators.joins import attach, union_by_name

TILE = ["pivot", "low", "high"]
# MinHash scans a batch's n-grams once per hash function, so they should fit in the CPU cache.
SIGNING_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``ngram``-word sets meet a Jaccard ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. A block is limited to roughly ``block_sets`` sets and
    ``block_ngrams`` n-grams, which bounds task memory.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.999
    max_hashes: int = 256
    block_sets: int = 1024
    block_ngrams: int = 500_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate counting the blocks needed for group members matching ``condition``."""
        ngrams = F.sum(F.when(condition, F.col("ngrams")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self.block_sets, ngrams / self.block_ngrams
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

    A cluster is a connected component of the link graph. Its ``class_id`` is its lowest ``doc_id``,
    which is the document kept. ``n_links`` counts the other documents linked to this one, including
    exact duplicates. Other columns of ``docs`` are ignored.
    """
    return _build_clusters(docs, similarity, count_links=True)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the linked pairs of representatives and the document-to-representative mapping.

    The first DataFrame has ``set_id``, a greater ``other_set_id`` and their ``similarity``. It grows
    quadratically with the size of a near-duplicate group, so it is meant for inspecting a subset of
    a corpus. The second has ``doc_id``, ``set_id`` and the number of ``copies`` of that set.
    """

    def extract_pairs(tile: pa.Table) -> Columns:
        left, right, scores = _verify_candidate_pairs(tile, similarity)
        ids = tile["set_id"].to_numpy()
        return [
            np.minimum(ids[left], ids[right]),
            np.maximum(ids[left], ids[right]),
            scores,
        ]

    members, candidates = _find_candidates(docs, similarity)
    tiles = _tiles(
        candidates.withColumn("core", F.lit(None).cast("bigint")), similarity
    )
    schema = "set_id bigint, other_set_id bigint, similarity double"
    return map_groups(tiles, TILE, extract_pairs, schema), members


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster, preserving all columns regardless of their names.

    Rows with a null ``doc_id`` are kept, as are all rows that share a retained ``doc_id``.
    """
    clusters = _build_clusters(docs, similarity, count_links=False)
    dropped_ids = keep(clusters.filter(~F.col("kept")).select("doc_id"))
    candidate_rows, retained_rows = prefilter_by_ids(
        docs.select("doc_id", F.struct("*").alias("row")), dropped_ids, "doc_id"
    )
    return (
        candidate_rows.join(dropped_ids, "doc_id", "left_anti")
        .unionByName(retained_rows)
        .select("row.*")
    )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    def summarise_tile(tile: pa.Table) -> Columns:
        left, right, _ = _verify_candidate_pairs(tile, similarity)
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.bincount(np.r_[left, right], copies[np.r_[right, left]], len(ids))
        roots = find_min_connected_nodes(len(ids), left, right)
        is_linked = links > 0
        return [
            ids[roots[is_linked]],
            ids[is_linked],
            links[is_linked].astype(np.int64),
        ]

    members, candidates = _find_candidates(docs, similarity)
    skewed_sets = keep(_find_skewed_sets(candidates, similarity))
    threshold = similarity.threshold
    cores, isolated_sets, families = split_skewed_sets(
        skewed_sets, similarity.ngram, threshold, count_links
    )
    family_links = compute_family_links(
        families, threshold, similarity.block_sets, similarity.block_ngrams
    )
    classified_sets = keep(
        union_by_name(families.select("set_id", "core"), isolated_sets)
    )
    remaining_pivots = F.coalesce(F.array_except("pivots", "crowds"), "pivots")
    pruned_candidates = candidates.join(classified_sets, "set_id", "left").withColumn(
        "pivots", remaining_pivots
    )
    tiles = _tiles(pruned_candidates, similarity)
    tile_links = map_groups(tiles, TILE, summarise_tile, LINK_SCHEMA)
    # A core's id is a pivot, which may not belong to the core or even to the same cluster.
    core_stats = cores.groupBy("core").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("size")
    )
    core_links = attach(cores, core_stats, ["core"]).selectExpr(
        "root", "set_id", "size - copies"
    )
    all_links = keep(tile_links.union(family_links).union(core_links))

    components = connected_components(all_links.select("group", "member").distinct())
    totals = (
        all_links.groupBy("member")
        .agg(F.sum("links").alias("links"))
        .join(components, "member")
    )
    class_id = F.coalesce("component_id", "set_id")
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    return attach(
        members, totals.withColumnRenamed("member", "set_id"), ["set_id"], "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        *([n_links] if count_links else []),
        (F.col("doc_id") == class_id).alias("kept"),
    )


def _find_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set, and the ``pivots`` and ``text`` of sets sharing an LSH bucket."""
    texts = get_texts_by_id(docs)
    banding = similarity.banding

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = ngram_sets(batch["text"], similarity.ngram)
        digests = [hashlib.sha256(grams).digest() for grams in sets]
        return [
            batch["doc_id"],
            digests,
            list(map(len, sets)),
            list(banding.hashes(sets)),
        ]

    schema = "doc_id bigint, digest binary, ngrams bigint, hashes array<bigint>"
    signatures = keep(map_texts(texts, compute_signatures, schema, SIGNING_BYTES))
    sets = keep(
        signatures.groupBy("digest", "ngrams", "hashes").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        )
    )
    band_hashes = sets.select("set_id", F.explode("hashes").alias("hash"))
    buckets = band_hashes.groupBy("hash").agg(
        F.min("set_id").alias("pivot"), F.count("*").alias("n")
    )
    pivots = keep(
        attach(band_hashes, buckets.filter(F.col("n") > 1), ["hash"])
        .groupBy("set_id")
        .agg(F.collect_set("pivot").alias("pivots"))
        .join(sets.select("set_id", "copies", "ngrams"), "set_id")
    )
    members = attach(signatures.select("doc_id", "digest"), sets, ["digest"])
    candidate_texts, _ = prefilter_by_ids(
        texts.toDF("set_id", "text"), pivots, "set_id"
    )
    return members.select("doc_id", "set_id", "copies"), keep(
        pivots.join(candidate_texts, "set_id")
    )


def _find_skewed_sets(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets in skewed groups, with those groups in ``crowds`` and an assigned ``core``.

    A group is skewed if it needs multiple blocks. Each set votes for its largest skewed group and
    is assigned the core with the most votes in that group, so overlapping groups of near
    duplicates of the same text end up sharing a core.
    """
    memberships = candidates.select(
        "set_id", "ngrams", F.explode("pivots").alias("crowd")
    )
    sizes = memberships.groupBy("crowd").agg(
        similarity.blocks(F.lit(True)).alias("blocks")
    )
    largest_group = F.min(F.struct(-F.col("blocks"), "crowd"))["crowd"]
    skewed_sets = keep(
        attach(memberships, sizes.filter(F.col("blocks") > 1), ["crowd"])
        .groupBy("set_id")
        .agg(largest_group.alias("crowd"), F.collect_set("crowd").alias("crowds"))
    )
    votes = skewed_sets.select(
        F.col("crowd").alias("core"), F.explode("crowds").alias("crowd")
    )
    top_core = F.max(F.struct("count", "core"))["core"].alias("core")
    core_by_group = (
        votes.groupBy("crowd", "core").count().groupBy("crowd").agg(top_core)
    )
    assigned_sets = attach(skewed_sets, core_by_group, ["crowd"]).drop("crowd")
    return assigned_sets.join(candidates.drop("pivots"), "set_id")


def _tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each group member to every tile that includes its block.

    A group's largest core gets dedicated blocks, which are paired only with the ``outer`` blocks.
    """
    memberships = candidates.withColumn("pivot", F.explode("pivots"))
    core_counts = (
        memberships.filter(F.isnotnull("core")).groupBy("pivot", "core").count()
    )
    largest_cores = core_counts.groupBy("pivot").agg(
        F.max(F.struct("count", "core"))["core"].alias("main")
    )
    is_inner = F.coalesce(F.col("core") == F.col("main"), F.lit(False))
    block_counts = keep(
        attach(memberships, largest_cores, ["pivot"], "left")
        .groupBy("pivot", "main")
        .agg(similarity.blocks(~is_inner), similarity.blocks(is_inner))
        .toDF("pivot", "main", "outer", "inner")
    )
    tiles = assign_tiles(
        attach(memberships, block_counts.filter(F.col("outer") > 0), ["pivot"]),
        is_inner,
    )
    return tiles.select(*TILE, "block", "set_id", "copies", "pivots", "core", "text")


def _verify_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the similarity of each linked pair assigned to this tile."""
    pivot, low, high = (tile[name][0].as_py() for name in TILE)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )

    def split_by_block(
        values: list[np.ndarray],
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return [values[row] for row in left], [values[row] for row in right]

    pivots = (
        np.array(row_pivots, np.int64) for row_pivots in tile["pivots"].to_pylist()
    )
    should_verify = (
        overlaps(
            *split_by_block([row_pivots[row_pivots < pivot] for row_pivots in pivots])
        )
        == 0
    )
    core = tile["core"].fill_null(0).to_numpy()
    in_core = tile["core"].is_valid().to_numpy()
    should_verify &= ~(
        np.equal.outer(core[left], core[right])
        & np.outer(in_core[left], in_core[right])
    )
    if low == high:
        should_verify = np.triu(should_verify, 1)
    if not should_verify.any():
        return left[:0], right[:0], np.empty(0)
    scores = pairwise_jaccard(
        *split_by_block(ngram_sets(tile["text"].combine_chunks(), similarity.ngram))
    )
    left_idx, right_idx = np.nonzero(should_verify & (scores >= similarity.threshold))
    return left[left_idx], right[right_idx], scores[left_idx, right_idx]
