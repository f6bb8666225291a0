"""A property graph stored as vertex and edge tables, with properties as JSON objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import json_object
from tallyhouse.operators.joins import attach
from tallyhouse.session import SHUFFLE_PARTITIONS_SETTING


def to_vertices(
    df: DataFrame, id_col: str, vertex_type: str, *properties: Column | str
) -> DataFrame:
    """Create one vertex for each row with a non-null identifier."""
    return df.filter(F.isnotnull(id_col)).select(
        F.col(id_col).cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        json_object(*properties).alias("properties"),
    )


def to_edges(
    df: DataFrame,
    source: tuple[str, str],
    edge_type: Column | str,
    target: tuple[str, str],
    *properties: Column | str,
) -> DataFrame:
    """Create one edge per row. ``source`` and ``target`` are (id column, vertex type) tuples."""
    endpoint_cols = [
        column
        for role, (id_col, vertex_type) in (("subject", source), ("object", target))
        for column in (
            F.col(id_col).cast("string").alias(f"{role}_identifier"),
            F.lit(vertex_type).alias(f"{role}_type"),
        )
    ]
    return df.select(
        *endpoint_cols,
        F.lit(edge_type).alias("edge_type"),
        json_object(*properties).alias("properties"),
    )


def with_properties(df: DataFrame, schema: str) -> DataFrame:
    """Parse the vertex or edge properties declared in ``schema`` into typed columns."""
    parsed = df.withColumn("_parsed", F.from_json("properties", schema))
    return parsed.select(*df.drop("properties").columns, "_parsed.*", "properties")


def generate_member_pairs(
    members: DataFrame, group_col: str, member_col: str, slice_size: int = 256
) -> DataFrame:
    """Return each pair of members in a group: ``subject`` has the higher id, ``object`` the lower.

    Use this only when the pairs themselves are needed. ``connectivity`` answers reachability
    queries without materialising them.

    To mitigate skew, groups with more than ``slice_size`` members are split into slices, and each
    pair of slices gets its own join key, which spreads a large group across the cluster.
    Groups with similar members go to the same ``task``. Aggregating by task and pair needs no
    shuffle and combines most duplicates of a pair.
    """
    # Fix the partition count, or Spark would size partitions by input members, not output pairs.
    # Double it because aggregating within a task needs two hash tables, partial and final.
    num_partitions = 2 * int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    num_slices = F.col("_slices")
    sliced = attach(
        members,
        _assign_batches(members, group_col, member_col, slice_size),
        [group_col],
    ).select(
        *members.columns,
        "_batch",
        F.pmod(F.hash(member_col), num_slices).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("_other"),
    )
    # The partition id is symmetric in the two slices, so both join sides reuse one shuffle.
    partition_id = F.pmod(
        F.hash("_batch", F.least("_own", "_other"), F.greatest("_own", "_other")),
        num_partitions,
    )
    partitioned = (
        sliced.select(*members.columns, "_own", "_other", partition_id.alias("task"))
        .repartitionById(num_partitions, "task")
        .select("task", group_col, "_own", "_other", F.struct(*members.columns))
    )
    subjects = partitioned.toDF(
        "task", group_col, "_subject_slice", "_object_slice", "subject"
    )
    objects = partitioned.toDF(
        "task", group_col, "_object_slice", "_subject_slice", "object"
    )
    return (
        subjects.join(objects, ["task", group_col, "_subject_slice", "_object_slice"])
        .filter(F.col("subject")[member_col] > F.col("object")[member_col])
        .select("subject", "object", "task")
    )


def _assign_batches(
    members: DataFrame, group_col: str, member_col: str, slice_size: int
) -> DataFrame:
    """Return each group's number of ``_slices`` and a ``_batch`` that similar groups tend to share.

    Groups are bucketed by MinHash: the more members two groups share, the likelier they are to
    have the same minimum member hash. A bucket that generates more pairs than two full slices is
    salted across several batches.
    """
    group_stats = members.groupBy(group_col).agg(
        (F.count("*") / slice_size).alias("_size"),
        F.min(F.hash(member_col)).alias("_least"),
    )
    batch_counts = group_stats.groupBy("_least").agg(
        F.ceil(F.sum(F.col("_size") ** 2)).alias("_lanes")
    )
    return attach(group_stats, batch_counts, ["_least"]).select(
        group_col,
        F.ceil("_size").cast("int").alias("_slices"),
        F.hash("_least", F.pmod(F.hash(group_col), "_lanes")).alias("_batch"),
    )
