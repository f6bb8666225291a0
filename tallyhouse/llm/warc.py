"""Read and write WARC 1.1 files, representing each record as a ``head`` and a ``payload``.

The head contains all bytes before the payload: the WARC header and the HTTP header, if present.
A record consists of its head, its payload and two CRLFs, so the split is lossless.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    make_arrow_udf,
    map_partitions,
    rows_to_columns,
)
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import FILE_SYSTEM_THREADS

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 10_000
EXTENSIONS = {"none": ".warc", "gzip": ".warc.gz"}
GZIP_LEVEL = 6
# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
MEMBER_END = b"\0"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32, the usual WARC encoding, with no prefix."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_chunks, ""), PLAIN_DIGITS, BASE32_DIGITS)


def record_id(name: Column) -> Column:
    """Return a name-based UUID, so record ids are stable across task retries."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_head(
    fields: dict[str, Column], http_header: Column, payload_bytes: Column
) -> Column:
    """Build a record head from the given header fields, omitting null fields."""
    content_length = F.octet_length(http_header) + payload_bytes
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in (fields | {"Content-Length": content_length}).items()
    ]
    return F.concat_ws(
        LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), http_header
    ).cast("binary")


def header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    header = F.substring_index(head.cast("string"), BLANK_LINE.decode(), 1)
    value = F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1)
    return F.nullif(value, F.lit(""))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as standard WARC files to a new directory at ``path``, preserving order.

    With ``gzip``, each record is a separate member so readers can seek to it. Null payloads are
    treated as empty, large payloads are not truncated, and rows with a null head are skipped.
    Files get their extension only after all are complete. Empty input produces an empty file.
    """
    if compression not in EXTENSIONS:
        raise ValueError(f"The compression must be one of {list(EXTENSIONS)}")
    content = F.concat("head", F.coalesce("payload", F.lit(b"")))
    line_sep = BLANK_LINE
    if compression == "gzip":
        compress_udf = make_arrow_udf(
            records.sparkSession, _to_gzip_members, "member binary"
        )
        content = compress_udf(content)["member"]
        line_sep = MEMBER_END
    writer = records.filter(F.isnotnull("head")).select(content.cast("string")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, "none", line_sep.decode()
    )
    _set_extensions(Folder(records.sparkSession, path), EXTENSIONS[compression])


def read_warc(spark: SparkSession, path: str, streamed: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``file``, ``position``, ``head`` and ``payload``.

    Spark lists the files and distributes them across tasks. Each task streams its files with Arrow
    and buffers a few megabytes of records at a time, so there is no file size limit. Set
    ``streamed`` to false for storage that only Spark can access; each file is then loaded fully
    into memory, with a 2 GB limit. Empty files produce no rows, and a corrupt record fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            file_path = file["path"].as_py()
            source = file["source"]
            raw = (
                _open(source.as_py())
                if streamed
                else pa.BufferReader(source.as_buffer())
            )
            with io.BufferedReader(raw, SLICE_BYTES) as stream:
                is_gzip = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
                records = parse_records(gzip.open(stream) if is_gzip else stream)
                yield from _batch_records(file_path, records)

    source = F.col("_metadata.file_path" if streamed else "content").alias("source")
    files = spark.read.format("binaryFile").load(path).select("path", source)
    return map_partitions(
        files, read_files, "file string, position bigint, head binary, payload binary"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record.

    Record boundaries come from Content-Length, so payloads may contain arbitrary bytes.
    """
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (LINE_END.encode(), b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
        if not (version.startswith(b"WARC/") and length_match):
            raise ValueError(f"Not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"A record does not end where its header says: {header[:200]!r}"
            )
        http_header, separator, payload = block.partition(BLANK_LINE)
        if re.search(rb"(?im)^Content-Type:[ \t]*application/http", header):
            yield header + http_header + separator, payload
        else:
            yield header, block


def _to_gzip_members(contents: pa.Array) -> Columns:
    """Compress each record as a gzip member, omitting the ``MEMBER_END`` Spark appends per row."""

    def compress_record(content: pa.Scalar) -> bytes:
        compressed = gzip.compress(content.as_py() + BLANK_LINE, GZIP_LEVEL, mtime=0)
        if not compressed.endswith(MEMBER_END):
            compressed += gzip.compress(b"", mtime=0)
        return compressed.removesuffix(MEMBER_END)

    return [list(map(compress_record, contents))]


def _set_extensions(folder: Folder, extension: str) -> None:
    def rename(name: str) -> None:
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}{extension}")

    with ThreadPoolExecutor(FILE_SYSTEM_THREADS) as pool:
        list(
            pool.map(rename, (name for name in folder.names() if name.endswith(".txt")))
        )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_stream(path, compression=None)


def _batch_records(
    file_path: str, records: Iterable[tuple[bytes, bytes]]
) -> Iterator[Columns]:
    """Yield a file's records in batches, flushing whenever a batch reaches ``SLICE_BYTES``."""
    rows, batch_bytes = [], 0
    for position, (head, payload) in enumerate(records):
        rows.append((file_path, position, head, payload))
        if (batch_bytes := batch_bytes + len(head) + len(payload)) >= SLICE_BYTES:
            yield rows_to_columns(rows)
            rows, batch_bytes = [], 0
    yield rows_to_columns(rows)
