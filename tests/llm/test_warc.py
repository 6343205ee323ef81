from __future__ import annotations

import hashlib
import io
import re
from collections import Counter

import pytest
import zstandard

from tests.llm.helpers import prose
from wickline.llm.queries import CAPTURED_AT
from wickline.llm.warc import read_index, read_records, write_archive

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic inputs: a payload that looks like a WARC record, and a URL that attempts header injection.
IMITATION = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
INJECTION = "http://example.org/é \r\nWARC-Type: x"
EDGE_CASE_PAGES = [
    (1, None),
    (2, ""),
    (3, IMITATION),
    (4, SMALL),
    (5, SMALL),
    (6, prose(0, 200_000)),
]
DUPLICATE_PAGES = [(7, LARGE), (9, LARGE), (9, LARGE), (None, LARGE), (8, LARGE)]
PAGES = [
    *EDGE_CASE_PAGES,
    *DUPLICATE_PAGES,
    *((page_id, prose(page_id % 70, 200)) for page_id in range(100, 300)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("a [b] c")
    rows = [
        (page_id, {1: None, 2: INJECTION}.get(page_id, "http://example.org/"), html)
        for page_id, html in PAGES
    ]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS text", "0 AS digest"
    )
    write_archive(
        pages, str(archive_dir), CAPTURED_AT, frame_bytes=4000, bundle_bytes=20_000
    )
    return archive_dir


def test_payloads_round_trip_through_response_and_revisit_records(spark, archive):
    records = {
        record.record_id: record
        for record in read_records(spark, str(archive)).collect()
    }
    resolved = [
        (record, records[record.refers_to or record.record_id].payload)
        for record in records.values()
    ]
    expected = Counter((page_id, html or "") for page_id, html in PAGES)
    assert (
        Counter((record.page_id, payload.decode()) for record, payload in resolved)
        == expected
    )
    assert all(
        record.payload_digest == hashlib.sha1(payload).hexdigest()
        for record, payload in resolved
    )

    response_page_ids = [
        record.page_id
        for record in records.values()
        if record.record_type == "response"
    ]
    assert sorted(response_page_ids) == [1, 2, 3, 4, 5, 6, 9, *range(230, 300)]
    urls = {record.page_id: record.url for record in records.values()}
    assert (urls[1], urls[2]) == (
        "about:blank",
        "http://example.org/%C3%A9%20%0D%0AWARC-Type:%20x",
    )


def test_bundles_decompress_to_valid_warc_with_standard_zstd_decoder(archive):
    record_count = 0
    for bundle in (archive / "bundles").iterdir():
        decoder = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BytesIO(decoder.read())
        while version := stream.readline():
            headers = b"".join(iter(stream.readline, b"\r\n")).decode()
            block = stream.read(
                int(re.search(r"^Content-Length: (\d+)", headers, re.MULTILINE)[1])
            )
            assert (version, block[:15], stream.read(4)) == (
                b"WARC/1.1\r\n",
                b"HTTP/1.1 200 OK",
                b"\r\n\r\n",
            )
            assert all(
                f"WARC-{name}: " in headers
                for name in ("Type", "Record-ID", "Date", "Target-URI")
            )
            record_count += 1
    assert record_count == len(PAGES)


def test_indexed_read_uses_single_frame_and_full_read_detects_corruption(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(page_id, "u", prose(page_id, 300)) for page_id in range(9)], SCHEMA
    ).coalesce(1)
    write_archive(pages, str(tmp_path), CAPTURED_AT, frame_bytes=4000)
    (bundle,) = (tmp_path / "bundles").iterdir()
    content = bytearray(bundle.read_bytes())
    assert content[-9:] == bytes([5, 0, 0, 0, 0, 0xB1, 0xEA, 0x92, 0x8F])
    # Deliberately corrupt a byte in the first frame.
    content[500] ^= 0xFF
    bundle.write_bytes(content)

    index_entry = read_index(spark, str(tmp_path)).where("page_id = 5")
    assert index_entry.first().frame == 2 and index_entry.first().offset > 0
    (record,) = read_records(spark, str(tmp_path), index_entry).collect()
    assert record.payload.decode() == prose(5, 300)
    with pytest.raises(Exception, match="decompression error"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path), CAPTURED_AT)
    assert read_records(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path), CAPTURED_AT)
