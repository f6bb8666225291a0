"""Exact token counts without materialising tokens.

Texts are split into chunks at fixed offsets, even in the middle of a word. Each chunk is
independently converted to a map over the states of the tokenizer's transducer. A prefix scan
composes the maps to give the cumulative token count at the end of every chunk. The chunks of a
long text are distributed across the cluster, and only their state maps are regrouped.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import null_to_empty
from tallyhouse.llm.tasks import Columns, map_partitions, map_texts, rows_to_columns
from tallyhouse.llm.token_transducer import BOUNDARY, CountingTransducer, StateMap
from tallyhouse.llm.tokenizer_files import broadcast_tokenizer

CHUNK_CHARACTERS = 2**14
SHUFFLE_THRESHOLD_BYTES = 4 * CHUNK_CHARACTERS

TEXT_KEY_SCHEMA = "doc_id bigint, digest string, n_bytes bigint"
COUNTS_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_tokens bigint, chunk_tokens array<bigint>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_characters: int = CHUNK_CHARACTERS,
    spread_bytes: int = SHUFFLE_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``chunk_tokens`` for each row.

    ``tokenizer_path`` is a BPE file with an end-of-word suffix. ``n_tokens`` matches the tokenizers
    library without added tokens; a special token in the text counts as one. ``chunk_tokens`` holds
    the cumulative count of completed tokens after each chunk of the normalised text. Texts larger
    than ``spread_bytes`` are distributed across tasks, which does not change their counts.

    Null and empty texts have zero bytes and tokens. Each input row produces one output row, even
    with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    get_transducer = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, CountingTransducer
    )

    def split_text(text: str) -> list[str]:
        normalised = get_transducer().normalise(text)
        starts = range(0, len(normalised) or 1, chunk_characters)
        return [normalised[start : start + chunk_characters] for start in starts]

    def count_locally(batch: pa.RecordBatch) -> Columns:
        transducer = get_transducer()
        maps_per_text = (
            map(transducer.state_map, split_text(text))
            for text in batch["text"].to_pylist()
        )
        totals = rows_to_columns(
            _count_from_state_maps(transducer, list(maps)) for maps in maps_per_text
        )
        return [batch["doc_id"], batch["n_bytes"], *totals]

    texts_df = docs.select(
        "doc_id", F.octet_length(null_to_empty()).alias("n_bytes"), null_to_empty()
    )
    is_long = F.col("n_bytes") > spread_bytes
    short_counts_df = map_texts(texts_df.filter(~is_long), count_locally, COUNTS_SCHEMA)
    return short_counts_df.unionByName(
        _count_distributed(texts_df.filter(is_long), get_transducer, split_text)
    )


def prefix_scan[T](items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan using a tree whose steps at each level are independent."""
    if len(items) < 2:
        return list(items)
    pair_prefixes = prefix_scan(list(map(combine, items[0::2], items[1::2])), combine)
    prefixes = list(items)
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = map(combine, pair_prefixes, items[2::2])
    return prefixes


def _count_from_state_maps(
    transducer: CountingTransducer, maps: Sequence[StateMap]
) -> tuple[int, list[int]]:
    _, *prefixes, total = prefix_scan([BOUNDARY, *maps, BOUNDARY], transducer.compose)
    return total.tokens, [prefix.tokens for prefix in prefixes]


def _count_distributed(
    texts_df: DataFrame,
    get_transducer: Callable[[], CountingTransducer],
    split_text: Callable[[str], list[str]],
) -> DataFrame:
    """Shuffle the chunks, compute their state maps in parallel, and run a prefix scan per text."""

    def explode_chunks(batch: pa.RecordBatch) -> Columns:
        return rows_to_columns(
            (row["doc_id"], row["digest"], row["n_bytes"], chunk_index, chunk)
            for row in batch.to_pylist()
            for chunk_index, chunk in enumerate(split_text(row["text"]))
        )

    def compute_state_maps(batch: pa.RecordBatch) -> Columns:
        map_columns = rows_to_columns(
            map(get_transducer().state_map, batch["text"].to_pylist())
        )
        return [*batch.drop_columns("text").columns, *map_columns]

    def scan_state_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            totals = (
                _count_from_state_maps(
                    get_transducer(),
                    [StateMap(m["head"], m["tokens"], m["exit"]) for m in maps.as_py()],
                )
                for maps in batch["maps"]
            )
            yield [
                batch["copies"],
                batch["doc_id"],
                batch["n_bytes"],
                *rows_to_columns(totals),
            ]

    keyed_df = texts_df.withColumn("digest", F.sha2("text", 256))
    chunks_df = map_texts(
        keyed_df, explode_chunks, f"{TEXT_KEY_SCHEMA}, place int, text string"
    )
    # This aggregation both shuffles the chunks across tasks and deduplicates repeated rows.
    deduplicated_df = chunks_df.groupBy(*chunks_df.columns).agg(
        F.count("*").alias("copies")
    )
    maps_df = map_texts(
        deduplicated_df,
        compute_state_maps,
        f"{TEXT_KEY_SCHEMA}, place int, copies bigint, head string, tokens bigint, exit binary",
    )
    sorted_maps = F.array_sort(
        F.collect_list(F.struct("place", "head", "tokens", "exit"))
    )
    per_text_df = maps_df.groupBy("doc_id", "digest", "n_bytes", "copies").agg(
        sorted_maps.alias("maps")
    )
    counts_df = map_partitions(
        per_text_df, scan_state_maps, f"copies bigint, {COUNTS_SCHEMA}"
    )
    return counts_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
