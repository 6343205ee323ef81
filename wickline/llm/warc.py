"""WARC 1.1 archives in seekable Zstandard bundles.

An archive is a folder. ``bundles/`` holds ``.warc.zst`` files, whose records are grouped into independent frames with a
seek table at the end. ``index/`` is a Parquet table that maps each record id to its bundle, its frame, and its offset
and length within that frame. Reading a record decompresses only one frame, and tasks can read a bundle in parallel.

The index is committed last, and only indexed records are part of the archive. Task retries are idempotent: they write
the same bytes to the same file. Bundle I/O uses PyArrow file systems, so the folder must be accessible from executors.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import get_text_array
from wickline.llm.blocks import ROW_LOCATION_COLUMNS, BlockStore, Columns, get_block_id
from wickline.llm.frames import stage
from wickline.llm.seekable import read_frame_offsets, read_frame, write_frames
from wickline.session import task_count
from wickline.sources import folders

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to string, payload binary"
)

# The WARC profile for a revisit of an identical payload, and the HTTP response header stored with each page.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 32 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a new archive with one record per row. Frame and bundle sizes are in uncompressed bytes.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    row with the largest id becomes a ``response``, and all others, including duplicate rows, a ``revisit`` of it.
    Ids must be integers, and nulls sort first. URLs are percent-encoded; a null URL becomes ``about:blank``.
    """
    spark = pages.sparkSession
    archive_path = folders.qualify_path(spark, folder)
    if next(folders.glob_paths(spark, archive_path, "*"), None):
        raise FileExistsError(f"{folder} is not empty")
    file_system, root = folders.resolve_arrow_path(archive_path)
    file_system.create_dir(f"{root}/bundles")

    columns = (
        F.col(id_column).cast("long"),
        F.make_valid_utf8(url_column),
        F.col(html_column).cast("string"),
    )
    blocks = BlockStore(pages.select(*columns).toDF("id", "url", "text"), bundle_bytes)
    digests = stage(
        blocks.scan(
            partial(_hash_large_payloads, min_revisit_bytes),
            "row int, id long, url string, digest binary",
        )
    )
    original = F.max(F.struct("id", "url", *ROW_LOCATION_COLUMNS)).alias("original")
    duplicate_digests = stage(
        digests.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = digests.join(duplicate_digests, "digest")
    revisits = duplicates.where(
        "block != original.block OR row != original.row"
    ).select(*ROW_LOCATION_COLUMNS, "original")

    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(_write_bundle, archive_path, uuid.uuid4(), date, frame_bytes)
    index_schema = "record_id string, page_id long, bundle string, frame int, offset long, length long"
    blocks.meet(revisits, write_fn, index_schema).drop("block").write.parquet(
        f"{archive_path}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length`` from the index."""
    return spark.read.parquet(f"{folders.escape_glob(folder)}/index")


def read_records(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read the records for the given index ``entries`` (all by default), with schema :data:`RECORD_SCHEMA`.

    Only the frames that contain them are read. ``payload_digest`` is the hex SHA-1 of the full payload. A revisit has a
    null ``payload`` and the original's record id in ``refers_to``. A corrupt bundle or digest mismatch fails the job.
    """
    entries = read_index(spark, folder) if entries is None else entries
    archive_path = folders.qualify_path(spark, folder)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = folders.resolve_arrow_path(archive_path)
        for bundle, frames in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bundle"),
        ):
            with file_system.open_input_file(f"{root}/bundles/{bundle}") as file:
                offsets = read_frame_offsets(file)
                for frame in frames:
                    content = read_frame(file, offsets, frame["frame"])
                    records = [
                        _parse_record(
                            content[span["offset"] : span["offset"] + span["length"]]
                        )
                        for span in frame["records"]
                    ]
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Each index entry expands to a full record, so size the partitions by the record bytes they will read.
    num_partitions = task_count(
        spark, entries.agg(F.sum("length")).first()[0] or 0, 1 << 20, 128 << 20
    )
    frames = entries.groupBy("bundle", "frame").agg(
        F.collect_list(F.struct("offset", "length")).alias("records")
    )
    return (
        frames.repartition(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, schema)
    )


def _hash_large_payloads(least: int, rows: pa.Table) -> Columns:
    payloads = get_text_array(rows)
    indices = pc.indices_nonzero(pc.greater_equal(pc.binary_length(payloads), least))
    # Use SHA-256 because the SHA-1 in the record header is vulnerable to collision attacks.
    digests = [
        hashlib.sha256(payload.as_buffer()).digest()
        for payload in payloads.take(indices)
    ]
    return {
        "row": indices,
        "id": rows["id"].take(indices),
        "url": rows["url"].take(indices),
        "digest": digests,
    }


def _write_bundle(
    folder: str,
    archive: uuid.UUID,
    date: str,
    frame_bytes: int,
    rows: pa.Table,
    revisits: pa.Table,
) -> Columns:
    def make_record_id(block_id: int, row_index: int) -> str:
        return uuid.uuid5(archive, f"{block_id}/{row_index}").urn

    block_id = get_block_id(rows)
    originals_by_row = dict(
        zip(revisits["row"].to_pylist(), revisits["original"].to_pylist(), strict=True)
    )
    pages = zip(
        rows["id"].to_pylist(),
        rows["url"].to_pylist(),
        get_text_array(rows).cast(pa.binary()),
        strict=True,
    )
    entries = []

    def iter_frames() -> Iterator[bytes]:
        frame_index, content = 0, bytearray()
        for row_index, (page_id, url, payload) in enumerate(pages):
            if len(content) >= frame_bytes:
                yield content
                frame_index = frame_index + 1
                content = bytearray()
            record_id = make_record_id(block_id, row_index)
            original = originals_by_row.get(row_index)
            fields = {
                "WARC-Record-ID": f"<{record_id}>",
                "WARC-Date": date,
                "WARC-Target-URI": _encode_uri(url),
            }
            if original:
                fields |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": f"<{make_record_id(original['block'], original['row'])}>",
                    "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                }
            record = _serialize_record(
                "revisit" if original else "response",
                fields | {"Page-ID": page_id},
                payload.as_py(),
            )
            entries.append((record_id, frame_index, len(content), len(record)))
            content += record
        yield content

    bundle_name = f"{block_id:016x}.warc.zst"
    with folders.whole_file(f"{folder}/bundles", bundle_name) as file:
        write_frames(file, iter_frames())
    index_columns = dict(
        zip(
            ("record_id", "frame", "offset", "length"),
            zip(*entries, strict=True),
            strict=True,
        )
    )
    return index_columns | {"page_id": rows["id"], "bundle": [bundle_name] * len(rows)}


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _serialize_record(
    record_type: str, fields: dict[str, object], payload: bytes
) -> bytes:
    content_block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if record_type == "response" else b""
    )
    fields = {
        "WARC-Type": record_type,
        **fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    header_lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(header_lines).encode(), _BLANK_LINE, content_block, _BLANK_LINE]
    )


def _parse_record(record: bytes) -> dict[str, object]:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[
            body.index(_BLANK_LINE) + len(_BLANK_LINE) : int(fields["Content-Length"])
        ]
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_digest": digest.hex(),
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }
