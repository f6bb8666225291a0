"""A content-addressed web archive that deduplicates payloads and preserves exact record heads.

An archive is a directory with two tables. ``payloads`` maps a SHA-256 to the compressed bytes, and
``heads`` has one row per record with the SHA-256 of its payload. Joining them reconstructs the
original records byte for byte. Digests are checked for collisions on write and verified against
the payloads on read. ``heads`` is written last, so its presence marks the archive as complete.
"""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import warc
from tallyhouse.llm.tables import deduplicate_by_id, null_to_empty
from tallyhouse.llm.tasks import Columns, make_arrow_udf, shuffle_cleanup, keep
from tallyhouse.operators.joins import attach

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
HTML_RESPONSE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_records(records: DataFrame, path: str) -> None:
    """Archive rows with ``head`` and ``payload`` columns to a new directory at ``path``.

    Null payloads are treated as empty. A large payload is stored in full by a single task.
    Duplicate rows are preserved, as are extra columns regardless of name.
    """
    metadata = F.struct(
        *(records[name] for name in records.columns if name != "payload")
    )
    heads = records.select(metadata.alias("record"), _content_address(F.col("payload")))
    _write(heads, records.select("payload"), path)


def archive_pages(
    pages: DataFrame,
    path: str,
    fetched_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
) -> None:
    """Archive one record per page, with UTF-8 encoded ``html``, to a new directory at ``path``.

    A large page is stored in full by a single task.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the highest ``page_id``
    gets a response record and the rest get revisit records that refer to it. The id is stored in
    the WARC-Page-ID field. Null html is treated as empty, and a null ``url`` becomes
    ``urn:page:ID``. Rows are deduplicated by id, keeping the maximum html value, and rows with a
    null id are dropped. Other columns are ignored. Empty input produces an empty archive.
    """
    pages = deduplicate_by_id(pages, "page_id", null_to_empty("html"), F.col("url"))
    payload = F.col("html").cast("binary").alias("payload")
    size = F.length(payload).cast("bigint").alias("size")
    digest = warc.payload_digest(payload).alias("label")
    metadata = keep(
        pages.select("page_id", "url", size, digest, _content_address(payload))
    )
    revisit_candidates = metadata.filter(F.col("size") >= min_revisit_bytes)
    originals = revisit_candidates.groupBy("address").agg(
        F.max("page_id").alias("original")
    )

    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    heads = attach(metadata, originals, ["address"], "left").select(
        F.struct(_build_page_head(is_revisit, fetched_at).alias("head")).alias(
            "record"
        ),
        F.when(is_revisit, _content_address(F.lit(b"")))
        .otherwise(F.col("address"))
        .alias("address"),
    )
    _write(heads, pages.select(payload), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct the archived records. A missing or corrupt payload fails the job.

    Revisits and other records with empty payloads share one address, so they bypass the join to
    avoid skew.
    """

    def restore(blobs: pa.Array, addresses: pa.Array) -> Columns:
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = [decompress(blob) if blob else b"" for blob in blobs.to_pylist()]
        for payload, address in zip(payloads, addresses.to_pylist(), strict=True):
            if hashlib.sha256(payload).digest() != address:
                raise ValueError(f"The payload {address.hex()} is missing or damaged")
        return [payloads]

    heads, payloads = (
        spark.read.parquet(f"{path}/{table}") for table in ("heads", "payloads")
    )
    restored = make_arrow_udf(spark, restore, "payload binary")("stored", "address")
    has_empty_payload = F.col("address") == _content_address(F.lit(b""))
    header_only = heads.filter(has_empty_payload).select("record.*", F.lit(b""))
    records = attach(heads.filter(~has_empty_payload), payloads, ["address"], "left")
    return records.select("record.*", restored["payload"].alias("payload")).union(
        header_only
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return page metadata from ``archive_pages`` records, resolving revisits to their responses.

    The output columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. Sizes and digests are computed from payloads, not read from headers.
    """

    def get_field(name: str) -> Column:
        return warc.header_field(F.col("head"), name)

    metadata = keep(
        records.select(
            get_field("WARC-Page-ID").cast("bigint").alias("page_id"),
            get_field("WARC-Type").alias("record_type"),
            get_field("WARC-Target-URI").alias("url"),
            F.coalesce(get_field("WARC-Refers-To"), get_field("WARC-Record-ID")).alias(
                "holder"
            ),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            warc.payload_digest(F.col("payload")).alias("payload_digest"),
        )
    )
    is_response = F.col("record_type") == "response"
    stat_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.filter(is_response).selectExpr(
        "holder", "page_id AS original", *stat_cols
    )
    refers_to = F.when(~is_response, F.col("original")).alias("refers_to")
    resolved = attach(metadata.drop(*stat_cols), responses, ["holder"], "left")
    return resolved.select("page_id", *stat_cols, "record_type", refers_to, "url")


def _write(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    spark = heads.sparkSession

    def hash_and_compress(contents: pa.Array) -> Columns:
        contents, compressor = contents.to_pylist(), zstandard.ZstdCompressor(level=1)
        addresses = [hashlib.sha256(content).digest() for content in contents]
        return [addresses, list(map(compressor.compress, contents))]

    entry = make_arrow_udf(spark, hash_and_compress, "address binary, stored binary")(
        "payload"
    )
    entries = payloads.filter(F.length("payload") > 0).select(entry.alias("entry"))
    with shuffle_cleanup(spark):
        # Deduplicate on content as well as digest, so a hash collision shows up as two rows.
        entries.select("entry.*").distinct().write.parquet(
            f"{path}/payloads", compression="none"
        )
    address_counts = spark.read.parquet(f"{path}/payloads").groupBy("address").count()
    if collision := address_counts.filter(F.col("count") > 1).first():
        raise ValueError(
            f"Different bytes were stored under the digest {collision.address.hex()}"
        )
    heads.write.parquet(f"{path}/heads")


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(payload, F.lit(b"")), 256)).alias("address")


def _build_page_head(is_revisit: Column, fetched_at: datetime) -> Column:
    date = F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def build_record_id(id_col: str) -> Column:
        return warc.record_id(F.concat(date, F.col(id_col).cast("string")))

    url = F.coalesce("url", F.format_string("urn:page:%d", "page_id"))
    for character in "\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "label"),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "Content-Type": F.lit(warc.HTTP_RESPONSE),
    }
    payload_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    return warc.build_head(
        fields, F.format_string(HTML_RESPONSE, "size"), payload_bytes
    )
