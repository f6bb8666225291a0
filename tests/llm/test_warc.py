"""Test round trips through WARC files and the archive. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm.warc import parse_records, read_warc, write_warc
from tallyhouse.llm.warc_store import (
    archive_pages,
    archive_records,
    list_pages,
    read_archive,
)
from tallyhouse.session import setting
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = (
    "page_id bigint, url string, html string, address string, size string, head string"
)
WARC_LIKE_CONTENT = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\né"
)
LONG_PAGE = "<p>long</p>" * 200_000
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/\r\nWARC-Type: revisit", "<p>same</p>"),
    (2, "http://c.example/ü", "<p>same</p>"),
    (2, "http://c.example/ü", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "http://d.example/", WARC_LIKE_CONTENT),
    (6, "http://e.example/", LONG_PAGE),
    (None, "http://f.example/", "no id"),
]


def expected_index_row(page_id: int, html: str, refers_to: int | None = None) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    return (
        page_id,
        len(html.encode()),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
    )


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def decompress_gzip_members(content: bytes) -> list[bytes]:
    """Decompress each gzip member independently and return the contents in order."""
    members = []
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


@pytest.fixture(scope="module")
def pages(frame):
    return frame(SCHEMA, [(*page, "x", "y", None) for page in PAGES])


@pytest.mark.parametrize(("least", "empty_refers_to"), [(0, 4), (1, None)])
def test_duplicates_become_revisits_of_max_page_id(
    spark, pages, tmp_path, least, empty_refers_to
):
    archive_pages(pages, str(tmp_path), min_revisit_bytes=least)
    expected = [
        *(
            expected_index_row(page_id, "<p>same</p>", refers_to)
            for page_id, refers_to in [(1, 9), (2, 9), (9, None)]
        ),
        expected_index_row(3, "", empty_refers_to),
        expected_index_row(4, ""),
        expected_index_row(5, WARC_LIKE_CONTENT),
        expected_index_row(6, LONG_PAGE),
    ]
    assert_rows(list_pages(read_archive(spark, str(tmp_path))).drop("url"), expected)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archived_pages_round_trip_through_warc_files(
    spark, pages, tmp_path, compression
):
    archive_pages(pages, f"{tmp_path}/archive")
    records_df = read_archive(spark, f"{tmp_path}/archive")
    write_warc(records_df, f"{tmp_path}/files", compression)
    assert_rows(
        read_warc(spark, f"{tmp_path}/files").select("head", "payload"),
        collect_sorted_rows(records_df),
    )


def test_external_warc_file_is_rebuilt_byte_for_byte(spark, tmp_path):
    payload = bytes(range(256))
    http_header = b"Content-Type: application/http\r\n"
    records = [
        record(
            b"WARC-Type: warcinfo\r\nX-Latin: \xe9\r\n", b"software: none\r\n\r\nmore"
        ),
        record(http_header, b"HTTP/1.0 200 OK\r\n\r\n" + payload),
        record(http_header, b"HTTP/1.0 200 OK\r\n\r\n" + payload),
        record(http_header, b"HTTP/1.1 404 Gone\r\nA:  b\r\n\r\n" + payload),
        record(b"", b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    original_df = read_warc(spark, f"{tmp_path}/crawl.warc.gz").withColumn(
        "address", F.lit("own")
    )
    archive_records(original_df, f"{tmp_path}/archive")
    rebuilt_df = read_archive(spark, f"{tmp_path}/archive")
    write_warc(
        rebuilt_df.repartition(1).sortWithinPartitions("position"),
        f"{tmp_path}/out",
        "none",
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_bytes() == b"".join(records)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2
    assert_rows(rebuilt_df.select("address").distinct(), [("own",)])


def test_detects_corrupted_payload(spark, pages, tmp_path):
    archive_pages(pages, f"{tmp_path}/good")
    headers_df, payloads_df = (
        spark.read.parquet(f"{tmp_path}/good/{t}") for t in ("heads", "payloads")
    )
    headers_df.write.parquet(f"{tmp_path}/bad/heads")
    # The payloads are deliberately corrupted for the test.
    corrupted_df = payloads_df.withColumn("stored", F.lit(zstandard.compress(b"other")))
    corrupted_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(PythonException, match="missing or damaged"):
        read_archive(spark, f"{tmp_path}/bad").collect()


def test_null_payload_is_written_as_empty(spark, frame, tmp_path):
    header = record(b"", b"")[:-4]
    records_df = frame("head binary, payload binary", [(header, None), (None, b"x")])
    write_warc(records_df, f"{tmp_path}/out")
    assert_rows(
        read_warc(spark, f"{tmp_path}/out").select("head", "payload"), [(header, b"")]
    )


def test_each_record_is_a_separate_gzip_member(spark, frame, tmp_path):
    payloads = [b"first", b"", bytes(range(256)) * 2**16, b"\0", b"first"]
    records = [record(b"", payload) for payload in payloads]
    rows = [
        (raw[: -len(body) - 4], body)
        for raw, body in zip(records, payloads, strict=True)
    ]
    write_warc(
        frame("head binary, payload binary", rows).coalesce(1), f"{tmp_path}/out"
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.name.endswith(".warc.gz")
    assert [
        member for member in decompress_gzip_members(part_file.read_bytes()) if member
    ] == records
    result_df = read_warc(spark, f"{tmp_path}/out").select(
        "position", F.length("payload")
    )
    assert_rows(result_df, enumerate(map(len, payloads)))


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_empty_input_round_trips(spark, frame, tmp_path, compression):
    write_warc(frame("head binary, payload binary", []), f"{tmp_path}/out", compression)
    assert read_warc(spark, f"{tmp_path}/out").isEmpty()


def test_rejects_unsupported_compression(frame, tmp_path):
    with pytest.raises(ValueError, match="must be one of"):
        write_warc(frame("head binary, payload binary", []), f"{tmp_path}/out", "bzip2")


@pytest.mark.parametrize("encode", [bytes, gzip.compress])
def test_streams_file_exceeding_binary_file_max_length(spark, tmp_path, encode):
    payloads = [b"%d" % number * 2**19 for number in range(15)]
    content = b"".join(encode(record(b"", payload)) for payload in payloads)
    (tmp_path / "100% of a crawl").write_bytes(content)
    (tmp_path / "empty").touch()
    expected = [
        (n, hashlib.md5(payload).hexdigest()) for n, payload in enumerate(payloads)
    ]
    columns = ["position", F.md5("payload")]
    assert_rows(
        read_warc(spark, str(tmp_path), streamed=False).select(columns), expected
    )
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "1000"):
        assert_rows(read_warc(spark, str(tmp_path)).select(columns), expected)


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="does not end"):
        list(parse_records(io.BytesIO(record(b"", b"payload")[:-6])))


def test_empty_input_produces_empty_archive(spark, frame, tmp_path):
    archive_pages(frame(SCHEMA, []), str(tmp_path))
    assert list_pages(read_archive(spark, str(tmp_path))).isEmpty()
