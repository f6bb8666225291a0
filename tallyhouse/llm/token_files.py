"""Store a corpus as a single stream of token ids, in compressed files with random access.

A token directory has two tables. ``segments`` holds the stream in ascending ``doc_id`` order: each
row is a ``pfor`` segment of roughly a million ids, with the ids and lengths of its documents.
Parquet is only the container, so Spark can commit the files on any file system and task retries
leave no partial output. ``parts`` has one row per file, with its offset in the stream. It is
written last, so its presence marks the directory as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm import pfor
from tallyhouse.llm.tables import get_texts_by_id
from tallyhouse.llm.tasks import Columns, map_partitions, slice_batch, rows_to_columns
from tallyhouse.llm.token_ids import ENCODE_BYTES, Encoder, serialise_ids
from tallyhouse.llm.tokenizer_files import broadcast_tokenizer
from tallyhouse.llm.words import counts_to_offsets

SEGMENT_SCHEMA = """
    part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
    blocks binary"""
PART_SCHEMA = "part int, part_start bigint, part_tokens bigint"
# Readers decode a row group at a time, and segments are large rows.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Encode all texts, append ``end_id`` to each, and write them to the new directory ``path``.

    A null or empty text encodes to just ``end_id``, and a long text is never split across segments.
    Rows are deduplicated by ``doc_id``, keeping the greatest text; rows with a null id are
    dropped. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_tokenizer(spark, tokenizer_path, Encoder)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for rows in (
            rows
            for batch in batches
            for rows in slice_batch(batch, "text", ENCODE_BYTES)
        ):
            ids, doc_offsets = get_encoder().encode(rows["text"], end_id)
            segment_fields = rows["part"][0].as_py(), offset, len(ids)
            doc_fields = rows["doc_id"].to_numpy(), np.diff(doc_offsets)
            yield rows_to_columns(
                [(*segment_fields, *doc_fields, pfor.encode(ids, percentile))]
            )
            offset += len(ids)

    sorted_df = (
        get_texts_by_id(docs).sort("doc_id").withColumn("part", F.spark_partition_id())
    )
    writer = map_partitions(sorted_df, encode_segments, SEGMENT_SCHEMA).write.options(
        **ROW_GROUP_OPTIONS
    )
    writer.parquet(f"{path}/segments", compression="none")

    sizes_df = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    sizes_df.select("part", start.alias("part_start"), "part_tokens").write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _iter_rows(batches):
            doc_offsets = counts_to_offsets(segment["lengths"])
            ids = serialise_ids(pfor.decode(segment["blocks"]), doc_offsets)
            yield [
                segment["doc_ids"],
                segment["start"] + doc_offsets[:-1],
                segment["lengths"],
                ids,
            ]

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(
        _read_segments_with_offsets(spark, path), decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)``, returning ``start`` and ``ids`` per segment.

    Only the footers of files outside the range are read, and the block index limits decoding to
    blocks that overlap it. A range containing no tokens returns no rows.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _iter_rows(batches):
            read_start = max(start, segment["start"])
            ids = pfor.decode(
                segment["blocks"],
                read_start - segment["start"],
                stop - segment["start"],
            )
            yield [[read_start], serialise_ids(ids, np.array([0, len(ids)]))]

    def overlaps_range(start_col: str, length_col: str) -> Column:
        end = F.col(start_col) + F.col(length_col)
        return F.greatest(start_col, F.lit(start)) < F.least(end, F.lit(stop))

    parts_df = _read_parts(spark, path).filter(
        overlaps_range("part_start", "part_tokens")
    )
    part_filter = F.col("part").between(
        *parts_df.agg(F.min("part"), F.max("part")).first()
    )
    segments_df = _read_segments_with_offsets(spark, path).filter(
        part_filter & overlaps_range("start", "n_tokens")
    )
    return map_partitions(segments_df, decode_range, "start bigint, ids binary")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PART_SCHEMA).parquet(f"{path}/parts")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read segments with their ``start`` in the stream. The broadcast has one row per file."""
    segments_df = _read_segments(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    return segments_df.withColumn("start", F.col("part_start") + F.col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
