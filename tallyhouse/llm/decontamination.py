"""Detect and remove benchmark contamination in training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
``window`` consecutive words of a benchmark item; a shorter item is a single window. A document
word is a hit if it falls within an occurrence of a window. The benchmark's suffix automaton is
broadcast and documents are streamed through it, so they are never shuffled.

A benchmark larger than ``shard_bytes`` is sharded, with identical results, and only a Bloom filter
of its windows is broadcast. One pass finds the candidate passages that pass the filter, and a join
routes each distinct passage to the shards containing one of its windows. Tasks then build each
shard's automaton and match the passages against it. Regardless of the shard count, documents are
scanned three times, and only those that may have a hit are shuffled.

Null and empty texts have no words, in both documents and items. An item with a null id still
matches but is not listed, and duplicate ids are listed once. Each document row is evaluated
independently and in full, regardless of its id or length. An empty benchmark produces no hits,
and an empty corpus produces no rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spans import (
    SPANS_SCHEMA,
    Span,
    as_spans,
    covered,
    merged,
    remove_spans,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.tables import null_to_empty, prefilter_by_ids
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    make_arrow_udf,
    keep,
    map_groups,
    map_texts,
    slice_batch,
    rows_to_columns,
)
from tallyhouse.llm.window_filter import WindowFilter
from tallyhouse.llm.words import ASCII_NON_ALPHANUMERIC, Words
from tallyhouse.operators.joins import attach, union_by_name

WINDOW_SIZE = 10
MAX_COVERAGE = 0.5
SHARD_BYTES = 4 * 2**20
# Passage volume matched by each task that builds a shard's automaton, as a multiple of shard size.
PASSAGES_PER_SHARD = 8
OVERLAP_SCHEMA = f"n_words bigint, n_hit bigint, spans {SPANS_SCHEMA}, items array<string>, longest bigint"
TEXT_KEY = ["key", "digest"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, hit ``spans``, ``items`` and ``longest`` per row.

    ``benchmark`` must have ``item_id`` and ``text``. Item ids are returned as strings in ascending
    order. ``longest`` is the length of the longest run of hit words found in a single item. Other
    columns of both inputs are ignored.
    """
    rows = _with_overlap(docs.select("doc_id", "text"), benchmark, window, shard_bytes)
    return rows.select("row.doc_id", "overlap.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    max_coverage: float = MAX_COVERAGE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove hit spans from each text and drop rows whose hit ratio exceeds ``max_coverage``.

    A ``max_coverage`` of 0 drops every row with a hit. Rows without hits are unchanged, as are all
    columns other than ``text``, regardless of their names.
    """

    def remove_hits(texts: pa.Array, spans: pa.Array) -> Columns:
        words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
        return [
            [
                remove_spans(words, i, as_spans(hits))
                for i, hits in enumerate(spans.to_pylist())
            ]
        ]

    rows = _with_overlap(docs, benchmark, window, shard_bytes)
    hit_count = F.col("overlap.n_hit")
    text = F.col("row.text")
    retained_rows = rows.filter(hit_count <= max_coverage * F.col("overlap.n_words"))
    if not max_coverage:
        # No hits remain, so skip the UDF, which would need a second Python worker in every task.
        return retained_rows.select("row.*")
    stripped = make_arrow_udf(docs.sparkSession, remove_hits, "text string")(
        F.when(hit_count > 0, text), F.col("overlap.spans")
    )
    cleaned_row = F.col("row").withField(
        "text", F.when(hit_count > 0, stripped["text"]).otherwise(text)
    )
    return retained_rows.select(cleaned_row.alias("row")).select("row.*")


class BenchmarkIndex:
    """Vocabulary and suffix automaton for a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].combine_chunks())
        encoded = words.values().dictionary_encode()
        token_ids = [
            item.tolist()
            for item in np.split(encoded.indices.to_numpy(), words.first[1:-1])
        ]
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(token_ids, len(self._vocabulary), window)

    def overlaps(self, texts: pa.Array) -> Columns:
        """Return ``OVERLAP_SCHEMA`` columns per text, looking up items once per distinct window."""
        words = _words(texts)
        spans, windows = ([set() for _ in range(len(texts))] for _ in range(2))
        longest = [0] * len(texts)
        for text_idx, span, window, match_length in self.occurrences(words):
            spans[text_idx].add(span)
            windows[text_idx].add(window)
            longest[text_idx] = max(longest[text_idx], match_length)
        spans = list(map(merged, spans))
        ids = [
            sorted(set().union(*map(self.items_with, matched)) - {None})
            for matched in windows
        ]
        return [words.counts, list(map(covered, spans)), spans, ids, longest]

    def items_with(self, window: int) -> list[str | None]:
        """Return the ids of the items that contain ``window``."""
        return [self._ids[item] for item in self._automaton.items_with(window)]

    def occurrences(self, words: Words) -> Iterator[tuple[int, Span, int, int]]:
        """Yield the text index, span, window and match length of each window occurrence."""
        vocab_indices = pc.index_in(words.values(), value_set=self._vocabulary)
        token_ids = vocab_indices.fill_null(len(self._vocabulary)).to_numpy()
        for begin, end in self._automaton.candidate_runs(token_ids, words.first):
            text_idx = np.searchsorted(words.first, begin, side="right") - 1
            offset = int(begin - words.first[text_idx])
            for start, stop, *match in self._automaton.matches(
                token_ids[begin:end].tolist()
            ):
                yield text_idx, (offset + start, offset + stop), *match


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``overlap`` across all benchmark shards."""
    items = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty()
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", *items.columns))
    (total_bytes,) = items.agg(F.zeroifnull(F.sum(item_bytes))).first()
    rows = docs.select(F.struct("*").alias("row"))
    if total_bytes > shard_bytes:
        shard = F.pmod(F.xxhash64(*items.columns), math.ceil(total_bytes / shard_bytes))
        return _with_sharded_overlap(
            rows, keep(items.withColumn("shard", shard)), window, shard_bytes
        )

    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(BenchmarkIndex(items.toArrow(), window))
    overlap_udf = make_arrow_udf(
        spark, lambda texts: index.value.overlaps(texts), OVERLAP_SCHEMA
    )
    return rows.select("row", overlap_udf("row.text").alias("overlap"))


def _with_sharded_overlap(
    rows: DataFrame, items: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Add ``overlap`` by routing candidate passages to shards. ``items`` must have a ``shard``."""
    text = F.col("row.text")
    keyed_rows = rows.withColumns(
        {"key": F.xxhash64(text), "digest": F.sha2(text, 256)}
    )
    windows = keep(_hash_windows(items, window))
    passages = keep(
        _find_candidate_passages(keyed_rows.select(*TEXT_KEY, text), windows, window)
    )
    matches = _match_in_shards(
        passages, windows, items, window, PASSAGES_PER_SHARD * shard_bytes
    )
    hits = keep(
        attach(passages.select(*TEXT_KEY, "start", "passage"), matches, ["passage"])
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_set(F.struct("start", "spans", "items", "longest")).alias("hits")
        )
    )
    candidate_rows, clean_rows = prefilter_by_ids(keyed_rows, hits, "key")
    overlap = make_arrow_udf(
        rows.sparkSession, _merge_passage_overlaps, OVERLAP_SCHEMA
    )(text, "hits").alias("overlap")
    return union_by_name(
        attach(candidate_rows, hits, TEXT_KEY, "left"), clean_rows
    ).select("row", overlap)


def _hash_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the ``hash`` and ``size`` of each window, deduplicated per ``shard``."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        sizes = np.minimum(words.counts, window)
        item_idx, offsets = words.leading(
            np.where(sizes > 0, words.counts - sizes + 1, 0)
        )
        hashes = words.window_hashes(words.first[item_idx] + offsets, sizes[item_idx])
        return [hashes.view(np.int64), sizes[item_idx], batch["shard"].take(item_idx)]

    return map_texts(
        items, hash_batch, "hash bigint, size bigint, shard bigint"
    ).distinct()


def _find_candidate_passages(
    texts: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Return the location, ``text`` and digest of each passage that may contain a hit."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(WindowFilter.of(windows))

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        # Consecutive windows of a match overlap, except single-word windows, which are adjacent.
        passages = bloom_filter.value.passages(
            _words(batch["text"]), touching=window == 1
        )
        keys = batch.select(TEXT_KEY).take(passages.text)
        return [*keys.columns, passages.start, passages.content, passages.hashes]

    schema = (
        "key bigint, digest string, start bigint, text string, hashes array<bigint>"
    )
    return map_texts(texts, extract_passages, schema).withColumn(
        "passage", F.unhex(F.sha2("text", 256))
    )


def _match_in_shards(
    candidates: DataFrame,
    windows: DataFrame,
    items: DataFrame,
    window: int,
    partition_bytes: int,
) -> DataFrame:
    """Match each distinct ``passage`` against every shard that contains one of its windows.

    A shard that receives more than ``partition_bytes`` of passages is salted on ``lane``, and its
    index is built once per salt value.
    """

    def match_passages(group: pa.Table) -> Columns:
        index = BenchmarkIndex(group.filter(group["passage"].is_null()), window)
        batches = group.filter(group["passage"].is_valid()).to_batches()
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, "text", SLICE_BYTES)
        )
        results = (
            [chunk["passage"].to_pylist(), *index.overlaps(chunk["text"])]
            for chunk in chunks
        )
        return rows_to_columns(
            row for columns in results for row in zip(*columns, strict=True)
        )

    passages = keep(
        candidates.select("passage", "text", "hashes").dropDuplicates(["passage"])
    )
    hashes = passages.select("passage", F.explode("hashes").alias("hash"))
    routes = attach(hashes, windows, ["hash"]).select("passage", "shard").distinct()
    routed_passages = keep(routes.join(passages.drop("hashes"), "passage"))
    num_salts = F.ceil(
        F.sum(F.octet_length("text") + F.length("passage")) / partition_bytes
    )
    salt_counts = keep(routed_passages.groupBy("shard").agg(num_salts.alias("lanes")))
    passage_salt = F.pmod(F.xxhash64("passage"), F.col("lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted_rows = union_by_name(
        attach(routed_passages, salt_counts, ["shard"]).withColumn(
            "lane", passage_salt
        ),
        attach(items, salt_counts, ["shard"]).withColumn("lane", all_salts),
    )
    return map_groups(
        salted_rows,
        ["shard", "lane"],
        match_passages,
        f"passage binary, {OVERLAP_SCHEMA}",
    )


def _merge_passage_overlaps(texts: pa.Array, hits: pa.Array) -> Columns:
    """Merge passage-level overlaps into ``OVERLAP_SCHEMA`` columns for each text."""

    def merge_hits(passage_hits: list[dict]) -> tuple:
        spans = merged(
            (hit["start"] + start, hit["start"] + stop)
            for hit in passage_hits
            for start, stop in as_spans(hit["spans"])
        )
        ids = sorted({item_id for hit in passage_hits for item_id in hit["items"]})
        return (
            covered(spans),
            spans,
            ids,
            max((hit["longest"] for hit in passage_hits), default=0),
        )

    return [
        _words(texts).counts,
        *rows_to_columns(merge_hits(row_hits or []) for row_hits in hits.to_pylist()),
    ]


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)
