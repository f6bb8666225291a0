"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are hash-partitioned into bounded shards, each with a representative sample of lengths. An
island-model genetic algorithm packs each shard, with one task per island. Between epochs, each
island's best packing migrates to its neighbour. This shuffle carries lengths, never texts or ids.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bin_evolution import Island
from tallyhouse.llm.tables import get_texts_by_id
from tallyhouse.llm.tasks import Columns, keep, map_groups, map_texts, rows_to_columns
from tallyhouse.llm.token_ids import ENCODE_BYTES, Encoder, serialise_ids
from tallyhouse.llm.tokenizer_files import broadcast_tokenizer
from tallyhouse.llm.words import counts_to_offsets

SEQUENCE_LENGTH = 2048
PIECE_KEY = ["doc_id", "piece"]
ISLAND_KEY = ["shard", "island"]
# One row per candidate packing of a shard. Both binary columns are int32 arrays in piece key order.
POPULATION_SCHEMA = (
    "shard bigint, island int, n_bins int, lengths binary, packing binary"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the genetic search. The packing is deterministic for a given configuration."""

    shard_pieces: int = 16384
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def split_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is terminated with ``end_id`` and split into pieces of ``capacity`` tokens; the
    first may be shorter. ``ids`` are little-endian unsigned 32-bit integers. A null or empty text
    yields only ``end_id``. Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows
    with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    load_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer, Encoder)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = load_encoder().encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - counts_to_offsets(piece_counts)[doc_idx]
        end = doc_lengths[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
        length = np.minimum(end, capacity)
        pieces = serialise_ids(ids, counts_to_offsets(length))
        return [batch["doc_id"].take(doc_idx), piece_idx, end - length, length, pieces]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(get_texts_by_id(docs), split_batch, schema, ENCODE_BYTES)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, overwriting those columns.

    ``pieces`` must have a unique (``doc_id``, ``piece``) key and a ``length`` from 1 to
    ``capacity``, as produced by ``split_documents``; otherwise ``ValueError`` is raised. No shard
    uses more sequences than best-fit decreasing would. Pieces of equal length are processed in key
    order. Empty input produces empty output.
    """
    pieces = keep(pieces.drop("sequence_id", "offset"))
    has_valid_length = F.col("length").between(1, capacity)
    stats = pieces.agg(
        F.count("*"), F.count_if(has_valid_length), F.count_distinct(*PIECE_KEY)
    )
    row_count, valid_count, key_count = stats.first()
    if key_count < row_count:
        raise ValueError(
            "Every piece must have a doc_id and a number, and no two the same"
        )
    if valid_count < row_count:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    shard = F.pmod(
        F.xxhash64(*PIECE_KEY), math.ceil(row_count / config.shard_pieces) or 1
    )
    items = pieces.select(shard.alias("shard"), *PIECE_KEY, "length")

    def init_islands(group: pa.Table) -> Columns:
        lengths = (
            _sort_by_piece_key(group)["length"].to_numpy().astype(np.int32).tobytes()
        )
        shard_id = group["shard"][0].as_py()
        return rows_to_columns(
            (shard_id, i, None, lengths, None) for i in range(config.islands)
        )

    population = map_groups(items, ["shard"], init_islands, POPULATION_SCHEMA)
    for epoch in range(config.epochs):
        population = _evolve_islands(population, capacity, config, epoch)
    best = population.groupBy("shard").agg(
        F.min(F.struct("n_bins", "packing")).alias("best")
    )
    combined = items.unionByName(
        best.select("shard", "best.packing"), allowMissingColumns=True
    )
    schema = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    return pieces.join(
        map_groups(combined, ["shard"], _apply_packing, schema), PIECE_KEY
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    ``packed`` is the output of ``pack``; other columns are ignored. A sequence's ``ids`` are null
    if any of its pieces has null ``ids``. Empty input produces empty output.
    """

    def concat_bytes(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))

    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            concat_bytes(F.col("pieces.ids")).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _evolve_islands(
    population: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island for one epoch, then copy its best packing to the next island."""

    def evolve_island(group: pa.Table) -> Columns:
        shard_id, island_id, lengths = (
            group[name][0].as_py() for name in (*ISLAND_KEY, "lengths")
        )
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(np.frombuffer(lengths, np.int32), capacity, rng)
        # Sort so that task retries produce the same offspring regardless of row order.
        packings = _decode_packings(sorted(group["packing"].drop_null().to_pylist()))
        packings = island.evolve(
            packings or island.founders(config.population),
            config.population,
            config.children_per_epoch,
        )
        assignments = [
            ((island_id + 1) % config.islands, packings[0]),
            *((island_id, packing) for packing in packings),
        ]
        return rows_to_columns(
            (shard_id, dest, packing.max() + 1, lengths, packing.tobytes())
            for dest, packing in assignments
        )

    return map_groups(population, ISLAND_KEY, evolve_island, POPULATION_SCHEMA)


def _apply_packing(group: pa.Table) -> Columns:
    """Compute a shard's sequence ids and offsets from the packing in the group's one extra row."""
    (packing,) = _decode_packings(group["packing"].drop_null().to_pylist())
    items = _sort_by_piece_key(group.filter(group["packing"].is_null()))
    order = np.argsort(packing, kind="stable")
    items, bins = items.take(order), packing[order].astype(np.int64)
    starts = counts_to_offsets(items["length"].to_numpy())[:-1]
    offsets = starts - starts[np.searchsorted(bins, bins)]
    sequence_ids = (items["shard"].to_numpy() << 24) + bins
    return [*(items[name].to_numpy() for name in PIECE_KEY), sequence_ids, offsets]


def _sort_by_piece_key(items: pa.Table) -> pa.Table:
    return items.sort_by([(name, "ascending") for name in PIECE_KEY])


def _decode_packings(packings: Sequence[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(packing, np.int32) for packing in packings]
