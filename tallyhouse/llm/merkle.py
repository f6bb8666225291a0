"""A Merkle manifest for a dataset: a single root hash and an inclusion proof for each row.

Each source has a tree over its rows in id order. A top-level tree combines their subroots in source
order. Each internal node is the SHA-256 of up to ``arity`` concatenated, hex-encoded child digests.

Each level is self-joined once per sibling on the sibling's computed index, and the first child of
each parent emits the next level. Proofs propagate from parents to children. No join key has more
than ``arity`` rows, so large sources do not cause skew. All levels are persisted as tables.

Every row is a leaf, including duplicates. Null ids and sources sort first, and ties on id are broken
by leaf digest. Null and empty fields hash differently, and long texts are not truncated. Other
columns are nested in the ``row`` struct to avoid name collisions. An empty dataset has no root.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import shuffle_cleanup, keep
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sequences import with_preceding_sum
from tallyhouse.scratch import stage_result
from tallyhouse.sources.folders import Folder

MANIFEST_FILE = "_MANIFEST"
ROWS, SOURCES = "rows", "sources"
# The left and right sibling digests at each level of the path from leaf to root.
PROOF_SCHEMA = "array<struct<before: array<binary>, after: array<binary>>>"

type Levels = list[DataFrame]


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row's fields, length-prefixing each so that the encoding is unambiguous."""
    strings = ((F.col(f) if isinstance(f, str) else f).cast("string") for f in fields)
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in strings
    )
    return F.unhex(
        F.sha2(F.concat(*(F.coalesce(text, F.lit("-")) for text in prefixed)), 256)
    )


def as_hex(digest: Column | str) -> Column:
    """Convert a stored 32-byte digest to the lowercase hex string used as hash input."""
    return F.lower(F.hex(digest))


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from ``leaf`` and its inclusion proof, without needing the manifest."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return _combine_digests(
            F.concat(siblings["before"], F.array(node), siblings["after"])
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, ordered leaf to root and left to right."""
    per_level = F.transform(
        proof, lambda siblings: F.concat(siblings["before"], siblings["after"])
    )
    return _combine_digests(F.flatten(per_level))


@dataclass(frozen=True)
class Manifest:
    """A dataset's hex-encoded ``root`` and the persisted levels of its trees, leaves first."""

    root: str | None
    arity: int
    rows: Levels
    sources: Levels

    @classmethod
    def write(cls, df: DataFrame, path: str, arity: int = 2) -> "Manifest":
        """Write a manifest from the ``source``, ``doc_id`` and ``leaf`` (``leaf_digest``) columns.

        ``path`` must not exist. All columns of ``df`` are persisted, so drop text columns first.
        """
        if arity < 2:
            raise ValueError("A node needs room for at least two children")
        folder, trees = Folder(df.sparkSession, path), {}

        def build_trees() -> DataFrame:
            leaves = df.select(F.struct("source"), "doc_id", "leaf", F.struct("*"))
            trees[ROWS] = _write_levels(leaves, folder / ROWS, arity)
            subroots = _select_roots(trees[ROWS]).select(
                F.lit(0), "tree", "digest", F.struct("*")
            )
            trees[SOURCES] = _write_levels(subroots, folder / SOURCES, arity)
            return trees[SOURCES][-1].select(as_hex("digest"))

        with shuffle_cleanup(df.sparkSession):
            (root,) = stage_result(build_trees).first() or [None]
        heights = {name: len(levels) for name, levels in trees.items()}
        folder.write_note(
            MANIFEST_FILE, json.dumps({"root": root, "arity": arity, "levels": heights})
        )
        return cls(root, arity, **trees)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest, raising ``FileNotFoundError`` if it is missing or incomplete."""
        metadata = json.loads(Folder(spark, path).read_note(MANIFEST_FILE) or "null")
        if not metadata:
            raise FileNotFoundError(f"{path} holds no complete manifest")
        trees = {
            name: [spark.read.parquet(f"{path}/{name}/{n}") for n in range(height)]
            for name, height in metadata["levels"].items()
        }
        return cls(metadata["root"], metadata["arity"], **trees)

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``. Two manifests differ only where these do."""
        return self.sources[0].select(
            "row.tree.source", F.col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each original ``row`` with its ``subroot`` and inclusion ``proof`` to the root."""
        root = self.sources[-1].withColumn("proof", F.array().cast(PROOF_SCHEMA))
        subroots = self._handed_down(self.sources, {len(self.sources) - 1: root})
        source_roots = keep(subroots.select("row.*", "proof"))
        roots_by_level = {
            n: source_roots.filter(F.col("level") == n) for n in range(len(self.rows))
        }
        leaves = self._handed_down(self.rows, roots_by_level)
        return leaves.select("row", F.col("top").alias("subroot"), "proof")

    def differences(self, df: DataFrame) -> DataFrame:
        """Return leaves with a nonzero ``surplus``: their count in ``df`` minus the manifest's.

        An updated row appears twice: its old leaf with -1, and its new leaf with 1.
        """
        sides = ((self.rows[0].select("row.*"), -1), (df, 1))
        keys = ("source", "doc_id", "leaf")
        deltas = union_by_name(
            *(side.select(*keys, F.lit(n).alias("surplus")) for side, n in sides)
        )
        net_counts = deltas.groupBy(*keys).agg(F.sum("surplus").alias("surplus"))
        return net_counts.filter(F.col("surplus") != 0)

    def _handed_down(self, levels: Levels, roots: Mapping[int, DataFrame]) -> DataFrame:
        """Propagate each root's digest (``top``) to its leaves, prepending siblings to ``proof``."""
        extended = F.concat(F.array(F.struct("before", "after")), "proof")
        nodes = None
        for n, level in reversed(list(enumerate(levels))):
            parts = [roots[n].withColumn("top", F.col("digest"))] if n in roots else []
            if nodes is not None:
                parents = nodes.select(
                    "tree", F.col("index").alias("parent"), "top", "proof"
                )
                children = level.withColumn("parent", _parent_index(self.arity))
                parts.append(
                    children.join(parents, ["tree", "parent"]).withColumn(
                        "proof", extended
                    )
                )
            nodes = union_by_name(*parts)
        return nodes


def _write_levels(leaves: DataFrame, folder: Folder, arity: int) -> Levels:
    """Build and write all tree levels from leaves given as (tree, order, digest, row)."""
    leaves = keep(leaves.toDF("tree", "order", "digest", "row"))
    (width,) = leaves.groupBy("tree").count().agg(F.zeroifnull(F.max("count"))).first()
    # Break ties by file row index so that even duplicate rows are spread across tasks.
    indexed = leaves.select("*", "_metadata.row_index")
    nodes = with_preceding_sum(
        indexed, "tree", ["order", "digest", "row_index"], F.lit(1), "index"
    )
    nodes = nodes.drop("order", "row_index")
    levels = []
    while True:
        level = _with_siblings(nodes, arity)
        path = (folder / str(len(levels))).path
        level.write.parquet(path)
        levels.append(folder.spark.read.schema(level.schema).parquet(path))
        if width <= 1:
            return levels
        nodes = _build_parent_level(levels[-1], arity)
        width = -(-width // arity)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's left and right sibling digests as ``before`` and ``after``."""
    index = F.col("index")
    slot = F.col("index") % arity
    joined = nodes
    sibling_cols = [f"sibling_{shift}" for shift in range(1, arity)]
    for shift, name in enumerate(sibling_cols, 1):
        sibling_index = (
            index.bitwiseXOR(1) if arity == 2 else index - slot + (slot + shift) % arity
        )
        siblings = nodes.select(
            "tree", index.alias("wanted"), F.col("digest").alias(name)
        )
        joined = joined.withColumn("wanted", sibling_index).join(
            siblings, ["tree", "wanted"], "left"
        )
    # The cyclic shifts yield the right siblings first, then wrap around to the left siblings.
    rotated = F.array(*sibling_cols)
    num_after = (arity - 1 - slot).cast("int")
    return joined.select(
        *nodes.columns,
        F.array_compact(F.slice(rotated, num_after + 1, arity)).alias("before"),
        F.array_compact(F.slice(rotated, 1, num_after)).alias("after"),
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    digest = _combine_digests(F.concat(F.array("digest"), "after")).alias("digest")
    first_children = level.filter((F.col("index") % arity == 0) & ~_is_root())
    return first_children.select("tree", _parent_index(arity).alias("index"), digest)


def _select_roots(levels: Levels) -> DataFrame:
    nodes = (level.withColumn("level", F.lit(n)) for n, level in enumerate(levels))
    return union_by_name(*nodes).filter(_is_root())


def _is_root() -> Column:
    return (F.col("index") == 0) & (F.size("after") == 0)


def _parent_index(arity: int) -> Column:
    return F.call_function("div", F.col("index"), F.lit(arity))


def _combine_digests(digests: Column) -> Column:
    concatenated = F.aggregate(
        digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest)
    )
    return F.unhex(F.sha2(as_hex(concatenated), 256))
