"""Substring deduplication by compacting the corpus's de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1 words.

1. Group edges by fingerprint and link each occurrence after the first to the position of the
   previous one, its source. Duplicates are linked at the first stage where they are co-located and
   only the earliest is forwarded. This limits skew: even a passage that makes up a third of the
   corpus reaches its group only a few hundred times.
2. Merge consecutive edges into one path until their sources diverge, which is where the graph
   branches. Paths are compacted within short segments, then assembled from the fragments by joins.
3. Verify each path against its source span by SHA-256. Windows affected by fingerprint collisions
   are matched again by SHA-256, so those collisions never change the result. Only texts that may
   contain a path are shuffled for this step.

Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by
``doc_id``, then by start position. Null and empty texts have no words. Rows that share a ``doc_id``
are deduplicated by keeping the maximum text, and rows with a null ``doc_id`` are dropped. Long
texts are processed in full, other columns are ignored, and empty input returns no rows.
"""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.exchange import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    Records,
)
from tallyhouse.llm.spans import SPANS_SCHEMA, as_spans, covered, merged, remove_spans
from tallyhouse.llm.tables import get_texts_by_id, prefilter_by_ids
from tallyhouse.llm.tasks import Columns, keep, map_texts, rows_to_columns
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import attach, union_by_name

WINDOW_SIZE = 20
# Target size of a shuffle group, in bytes of input text.
GROUP_BYTES = 8 * 2**20
SEGMENT_LENGTH = 256

# Edge records: (fingerprint, doc, start).
# Fragment records: (doc, start, edge count, source doc, source start - start).
EDGE_FIELDS, FRAGMENT_FIELDS = 3, 5
FRAGMENT_SCHEMA = (
    "doc_id bigint, start bigint, edges bigint, source_id bigint, shift bigint"
)
OWN = ["doc_id", "start", "stop"]
SOURCE = ["source_id", "source_start", "source_stop"]


def drop_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_SIZE, **tuning: int
) -> DataFrame:
    """Remove from each document the words covered by a window that has an earlier occurrence.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text``
    with its whitespace preserved. ``tuning`` is forwarded to ``find_duplicate_spans``.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        spans = [merged(as_spans(structs)) for structs in batch["spans"].to_pylist()]
        texts = [
            remove_spans(words, text_index, doc_spans)
            for text_index, doc_spans in enumerate(spans)
        ]
        return [batch["doc_id"], words.counts, list(map(covered, spans)), spans, texts]

    duplicates = keep(_group_by_document(find_duplicate_spans(docs, window, **tuning)))
    candidates, unaffected = prefilter_by_ids(
        get_texts_by_id(docs), duplicates, "doc_id"
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_SCHEMA}, text string"
    return map_texts(
        union_by_name(candidates.join(duplicates, "doc_id", "left"), unaffected),
        deduplicate_batch,
        schema,
    )


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_SIZE,
    group_bytes: int = GROUP_BYTES,
    fingerprint_bits: int = 64,
    max_fan: int = MAX_FAN_OUT,
) -> DataFrame:
    """Find duplicate spans of at least ``window`` words, each paired with an earlier occurrence.

    Returns ``doc_id``, ``start``, ``stop``, ``source_id``, ``source_start`` and ``source_stop``.
    Spans may overlap. ``group_bytes``, ``fingerprint_bits`` and ``max_fan`` do not affect which
    words are covered.
    """
    texts = get_texts_by_id(docs)
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_groups = total_bytes // group_bytes + 1
    fragments = _find_duplicate_fragments(
        texts, window, n_groups, fingerprint_bits, max_fan
    )
    paths = keep(_assemble_paths(keep(fragments), window))

    digests = keep(_hash_spans(texts, _union_with_source_spans(paths)))
    compared = keep(
        paths.join(digests, OWN)
        .join(digests.toDF(*SOURCE, "source_digest"), SOURCE)
        .select(
            *OWN, *SOURCE, (F.col("digest") == F.col("source_digest")).alias("equal")
        )
    )
    verified = compared.where("equal").drop("equal")
    mismatched = compared.where(~F.col("equal"))
    if mismatched.isEmpty():
        return verified
    return verified.unionByName(_resolve_hash_collisions(texts, mismatched, window))


def _find_duplicate_fragments(
    texts: DataFrame, window: int, n_groups: int, fingerprint_bits: int, max_fan: int
) -> DataFrame:
    """Find the fragments of duplicate paths, compacted per document segment."""
    edge_exchange = Exchange.among(n_groups, lambda edge: edge[0], max_fan)
    segment_exchange = Exchange.among(
        n_groups,
        lambda fragment: (fragment[0] << 24) + fragment[1] // SEGMENT_LENGTH,
        max_fan,
    )

    def send_edges(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        text_index, start = words.leading(np.maximum(words.counts - window + 1, 0))
        hashes = words.window_hashes(words.first[text_index] + start, window) >> (
            64 - fingerprint_bits
        )
        edges = np.stack([hashes.view(np.int64), doc_ids[text_index], start])
        duplicates, is_first = _link_duplicate_edges(edges)
        unlinked = edges.compress(is_first, axis=1)
        return edge_exchange.send(
            zlib.crc32(doc_ids), unlinked, _compact_fragments(duplicates)
        )

    def link_edges(inbox: Inbox) -> Columns:
        _, fragments = _link_incoming_edges(inbox)
        return segment_exchange.send(inbox.address, fragments)

    def compact(inbox: Inbox) -> Columns:
        return list(_compact_fragments(inbox.records(FRAGMENT_FIELDS)))

    linked = edge_exchange.receive(
        map_texts(texts, send_edges, MESSAGE_SCHEMA),
        link_edges,
        MESSAGE_SCHEMA,
        _link_incoming_edges,
    )
    return segment_exchange.receive(linked, compact, FRAGMENT_SCHEMA)


def _link_incoming_edges(inbox: Inbox) -> tuple[Records, Records]:
    """Return the earliest edge per fingerprint, and all duplicate fragments found so far."""
    edges = inbox.records(EDGE_FIELDS)
    duplicates, is_first = _link_duplicate_edges(edges)
    return edges.compress(is_first, axis=1), np.hstack(
        [duplicates, inbox.records(FRAGMENT_FIELDS)]
    )


def _link_duplicate_edges(edges: Records) -> tuple[Records, np.ndarray]:
    """Return a single-edge fragment for each duplicate, and a mask of first occurrences."""
    fingerprint, doc, start = edges
    group_ids, _ = pd.factorize(fingerprint)
    shared_indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    shared_indices = shared_indices[
        np.lexsort(
            (start[shared_indices], doc[shared_indices], group_ids[shared_indices])
        )
    ]
    same_group = np.diff(group_ids[shared_indices]) == 0
    previous = np.full(len(group_ids), -1)
    previous[shared_indices[1:][same_group]] = shared_indices[:-1][same_group]
    dup_indices = np.flatnonzero(previous >= 0)
    source_indices = previous[dup_indices]
    shift = start[source_indices] - start[dup_indices]
    fragments = np.stack(
        [
            doc[dup_indices],
            start[dup_indices],
            np.ones_like(dup_indices),
            doc[source_indices],
            shift,
        ]
    )
    return fragments, previous < 0


def _compact_fragments(fragments: Records) -> Records:
    """Merge fragments that are contiguous in both their document and their source."""
    fragments = fragments.take(np.lexsort((fragments[1], fragments[0])), axis=1)
    doc, start, n_edges, source, shift = fragments
    is_head = np.ones(len(doc), bool)
    is_head[1:] = np.diff([doc, source, shift]).any(axis=0) | (
        np.diff(start) != n_edges[:-1]
    )
    heads = np.flatnonzero(is_head)
    compacted = fragments.take(heads, axis=1)
    compacted[2] = np.add.reduceat(n_edges, heads)
    return compacted


def _assemble_paths(fragments: DataFrame, window: int) -> DataFrame:
    """Join contiguous fragments into maximal paths by pairing each path's first and last node."""
    join_keys = ["doc_id", "source_id", "shift"]
    start_nodes = fragments.select(*join_keys, F.col("start").alias("node"))
    end_nodes = fragments.select(
        *join_keys, (F.col("start") + F.col("edges")).alias("node")
    )
    path_number = (
        F.row_number().over(Window.partitionBy(*join_keys).orderBy("node")).alias("nth")
    )
    heads = start_nodes.join(end_nodes, [*join_keys, "node"], "left_anti")
    tails = end_nodes.join(start_nodes, [*join_keys, "node"], "left_anti")
    paths = heads.select(*join_keys, path_number, F.col("node").alias("start")).join(
        tails.select(
            *join_keys, path_number, (F.col("node") + window - 1).alias("stop")
        ),
        [*join_keys, "nth"],
    )
    source_bounds = (F.col(bound) + F.col("shift") for bound in ("start", "stop"))
    return paths.select(*OWN, "source_id", *source_bounds).toDF(*OWN, *SOURCE)


def _resolve_hash_collisions(
    texts: DataFrame, mismatched: DataFrame, window: int
) -> DataFrame:
    """Find the true duplicate windows in paths that failed verification and in their sources.

    Source links chain all occurrences of a fingerprint in order. So if a true duplicate is linked
    to a window with different words, an earlier copy of it is also part of a mismatched link.
    """
    start = F.explode(F.sequence("start", F.col("stop") - window)).alias("start")
    starts = _union_with_source_spans(mismatched).select("doc_id", start)
    digests = keep(
        _hash_spans(texts, starts.withColumn("stop", F.col("start") + window))
    )
    earliest = digests.groupBy("digest").agg(F.min(F.struct(*OWN)).alias("source"))
    duplicates = attach(digests, earliest, ["digest"]).where(
        F.struct(*OWN) > F.col("source")
    )
    return duplicates.select(*OWN, "source.*").toDF(*OWN, *SOURCE)


def _hash_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of the words in each distinct span."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        words, rows = Words.of(batch["text"]), []
        for row, first_word in zip(
            batch.drop_columns("text").to_pylist(), words.first, strict=False
        ):
            for start, stop in as_spans(row["spans"]):
                passage = words.data[
                    words.starts[first_word + start] : words.ends[first_word + stop - 1]
                ]
                digest = hashlib.sha256(b" ".join(passage.split())).digest()
                rows.append((row["doc_id"], start, stop, digest))
        return rows_to_columns(rows)

    schema = "doc_id bigint, start bigint, stop bigint, digest binary"
    candidates, _ = prefilter_by_ids(texts, spans, "doc_id")
    return map_texts(
        candidates.join(_group_by_document(spans), "doc_id"), hash_batch, schema
    )


def _union_with_source_spans(paths: DataFrame) -> DataFrame:
    return paths.select(*OWN).union(paths.select(*SOURCE))


def _group_by_document(spans: DataFrame) -> DataFrame:
    """Collect the distinct spans of each document into an array.

    The array size is bounded by a small multiple of the document length, because a window is used
    as a source at most once per shuffle.
    """
    return spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
