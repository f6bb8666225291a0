"""Test the manifest against a pure-Python Merkle tree implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.merkle import (
    Manifest,
    as_hex,
    root_from_proof,
    leaf_digest,
    proof_digest,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import setting
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.support import assert_rows, sort_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"
# The last two sources would sort in the opposite order under UTF-16.
DOCS_PER_SOURCE = {
    None: 4,
    "": 1,
    "Z": 2,
    "a": 3,
    "hot": 28,
    "\N{FULLWIDTH TILDE}": 9,
    "😀": 1,
}
SOURCES = [
    source for source, num_docs in DOCS_PER_SOURCE.items() for _ in range(num_docs)
]
DOCUMENTS = [
    (n * 37 % 101 - 50, source, f"text {n}") for n, source in enumerate(SOURCES)
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(*fields):
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_reference_tree(nodes, arity):
    """Return the root and each leaf's proof path, as (left, right) siblings per level."""
    paths, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, path in enumerate(paths):
            group_index, position = divmod(leaf_index // leaves_per_node, arity)
            path.append(
                (groups[group_index][:position], groups[group_index][position + 1 :])
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], paths


def build_reference_manifest(leaves, arity):
    """Return the root and a (doc_id, leaf, subroot, path) entry per (source, doc_id, leaf)."""
    leaves_by_source, entries = defaultdict(list), []
    for source, doc_id, leaf in sort_rows(leaves):
        leaves_by_source[source].append((doc_id, leaf))
    subtrees = [
        build_reference_tree([leaf for _, leaf in rows], arity)
        for rows in leaves_by_source.values()
    ]
    root, subroot_paths = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for rows, (subroot, paths), subroot_path in zip(
        leaves_by_source.values(), subtrees, subroot_paths, strict=True
    ):
        entries += [
            (*row, subroot, path + subroot_path)
            for row, path in zip(rows, paths, strict=True)
        ]
    return root, entries


def path_digest(path):
    return sha256(*(sibling for left, right in path for sibling in left + right))


def with_leaves(docs):
    return docs.withColumn("leaf", leaf_digest("doc_id", "source", "text")).drop("text")


def assert_matches_reference(manifest, documents, arity):
    leaves = [
        (source, doc_id, reference_leaf_digest(doc_id, source, text))
        for doc_id, source, text in documents
    ]
    root, entries = build_reference_manifest(leaves, arity)
    leaf, proof = F.col("row.leaf"), F.col("proof")
    digests = (leaf, "subroot", proof_digest(proof), root_from_proof(leaf, proof))
    assert manifest.root == root
    assert_rows(
        manifest.proofs().select("row.doc_id", *map(as_hex, digests)),
        [
            (doc_id, leaf, subroot, path_digest(path), root)
            for doc_id, leaf, subroot, path in entries
        ],
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_roots_and_proofs_match_reference(spark, frame, arity):
    leaves = with_leaves(frame(SCHEMA, DOCUMENTS).repartition(4))
    path = new_scratch_path(spark)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        Manifest.write(leaves, path, arity)
    assert_matches_reference(Manifest.read(spark, path), DOCUMENTS, arity)


def test_detects_updated_and_deleted_rows(spark, frame):
    unchanged = (1, "a", "same")
    updated = (2, "b", "old")
    deleted = (3, "b", "lost")
    before_df = with_leaves(frame(SCHEMA, [unchanged, updated, deleted]))
    after_df = with_leaves(frame(SCHEMA, [unchanged, (2, "b", "new")]))
    old, new = (
        Manifest.write(df, new_scratch_path(spark)) for df in (before_df, after_df)
    )
    assert old.differences(before_df).isEmpty() and old.root != new.root
    assert_rows(
        old.differences(after_df).select("doc_id", "surplus"),
        [(2, -1), (2, 1), (3, -1)],
    )
    assert [
        source
        for source, _ in collect_sorted_rows(old.subroots().exceptAll(new.subroots()))
    ] == ["b"]
    joined_df = old.proofs().join(after_df, F.col("row.doc_id") == F.col("doc_id"))
    is_valid_proof = as_hex(root_from_proof(F.col("leaf"), F.col("proof"))) == old.root
    assert_rows(joined_df.select("doc_id", is_valid_proof), [(1, True), (2, False)])


def test_leaf_digest_encodes_fields_unambiguously(frame):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "-"),
        ("-", None),
        ("", None),
        (None, None),
        ("", ""),
    ]
    digests = frame("x string, y string", pairs).select(as_hex(leaf_digest("x", "y")))
    assert_rows(digests.distinct(), [(reference_leaf_digest(*pair),) for pair in pairs])


def test_handles_edge_case_rows(spark, odd_docs):
    internal_columns = dict.fromkeys(
        ["source", "tree", "index", "proof", "after"], F.col("row")
    )
    leaves = with_leaves(odd_docs.withColumns(internal_columns))
    manifest = Manifest.write(leaves, new_scratch_path(spark), 4)
    assert_matches_reference(
        manifest,
        [(doc_id, source, text) for doc_id, text, source, *_ in EDGE_CASE_ROWS],
        4,
    )
    assert_rows(
        manifest.proofs().select("row.*").select(*CONFLICTING_COLUMNS),
        [row[2:] for row in EDGE_CASE_ROWS],
    )


def test_handles_single_row_empty_and_missing_manifests(spark, frame):
    single_row_manifest, empty_manifest = (
        Manifest.write(with_leaves(frame(SCHEMA, rows)), new_scratch_path(spark))
        for rows in (DOCUMENTS[:1], [])
    )
    assert_matches_reference(single_row_manifest, DOCUMENTS[:1], 2)
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, new_scratch_path(spark))
