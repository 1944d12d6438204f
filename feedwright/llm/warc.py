"""Read and write WARC 1.1 web archives, with each record compressed as a separate gzip member."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright import storage
from feedwright.llm.batches import SLICE_BYTES, iter_text_slices
from feedwright.scale.lookup import CheckpointedTable
from feedwright.task_files import resolve_filesystem, write_task_files

UNKNOWN_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> int:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new ``output_dir`` and return the record count.

    Each row becomes one WARC record. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id is written as a response, and the others as revisits that refer to it. Rows with a null id
    or tied for the largest id are also responses. Null html defaults to an empty payload, a null URL to
    ``about:blank`` and a null timestamp to the epoch. Spaces and control characters in URLs are percent-encoded.

    Duplicates are detected by digest, and each task writes its partition to one file. A file gets its final name
    only once complete, so task retries leave no duplicates. The directory appears after all tasks finish.
    """
    spark = pages.sparkSession
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce(captured_at.cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias(
            "captured_at"
        ),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).selectExpr(
        "struct(page_id, url, captured_at) AS capture",
        "payload",
        "unhex(sha2(payload, 256)) AS digest",
    )
    duplicate_digests = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = (
        CheckpointedTable.of(duplicate_digests)
        .attach(captures, ["digest"], "left", spread_by=["capture"])
        .selectExpr(
            "capture",
            "if(capture.page_id < original.page_id, original, NULL) AS original",
            "payload",
        )
    )

    with storage.created_atomically(spark, output_dir) as staging_dir:
        storage.make_folder(spark, staging_dir)
        uri = storage.as_uri(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_counts = [0]

            def compress_records(
                input_batches: Iterator[pa.RecordBatch],
            ) -> Iterator[bytes]:
                for batch in input_batches:
                    row_counts.append(len(batch))
                    for row_slice in iter_text_slices(batch["payload"]):
                        for row in batch[row_slice].to_pylist():
                            yield zlib.compress(
                                _serialize_record(**row), compression_level, _GZIP_WBITS
                            )

            # Write one file per task, or none if the task receives no batches.
            write_task_files(
                uri,
                (compress_records(chain([first], batches)) for first in batches),
                ".warc.gz",
            )
            yield pa.record_batch({"records": [sum(row_counts)]})

        return (
            records.mapInArrow(write_partition, "records BIGINT")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``input_dir`` into one row per record. Each file is streamed by one task.

    Returns the record's ``path``, ``offset`` and compressed ``length``, then ``record_type``, ``record_id``,
    ``refers_to_record``, ``page_id``, ``url``, ``captured_at``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1)
    and optionally ``payload``. A revisit has a null payload, with the size and digest of the original payload.
    A truncated file or a payload digest mismatch raises an error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = CheckpointedTable.of(
        reader.load(storage.escape_glob(input_dir)).select("_metadata.file_path")
    )
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            for offset, length, content in _iter_gzip_members(uri):
                rows.append(
                    {
                        "path": uri,
                        "offset": offset,
                        "length": length,
                        **_parse_record(content, f"{uri}@{offset}"),
                    }
                )
                if (buffered_bytes := buffered_bytes + len(content)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.frame.repartition(max(files.facts["rows"], 1)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the ``page_id`` of each revisit's original response, or null if it is not in ``records``."""
    target_ids = CheckpointedTable.of(
        records.select("refers_to_record").dropna().distinct()
    )
    responses = records.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    )
    originals = CheckpointedTable.of(
        target_ids.attach(responses, ["refers_to_record"], "left_semi").distinct()
    )
    return originals.attach(
        records.drop("refers_to"),
        ["refers_to_record"],
        "left",
        spread_by=["path", "offset"],
    )


def _sha1_base32(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def _derive_record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, URI and date. The id is deterministic, so revisits need no lookup to find it."""
    url = _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), capture["url"])
    date = capture["captured_at"].astimezone(UTC).isoformat().replace("+00:00", "Z")
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture['page_id']} {url} {date} {digest}')}>",
        url,
        date,
    )


def _serialize_record(capture: dict, original: dict | None, payload: bytes) -> bytes:
    digest = _sha1_base32(payload)
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    headers = {"WARC-Type": "revisit" if original else "response"}
    headers.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
            _derive_record_identity(capture, digest),
        )
    )
    if original:
        revisit_headers = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "WARC-Profile",
        )
        headers.update(
            zip(
                revisit_headers,
                (*_derive_record_identity(original, digest), _REVISIT_PROFILE),
            )
        )
    headers |= {
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, _DOUBLE_CRLF]
    )


def _iter_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip file."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=2**20
    ) as file:
        offset, buffer = 0, b""
        while buffer := buffer or file.read(2**14):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or file.read(2**14)):
                    raise ValueError(f"{uri} ends inside the record at {offset}")
                chunks.append(decompressor.decompress(buffer))
                length, buffer = (
                    length + len(buffer) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            yield offset, length, b"".join(chunks)
            offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_DOUBLE_CRLF)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(content: bytes, location: str) -> dict:
    headers, body = _split_headers_and_body(content)
    size = _parse_int(headers.get("content-length"))
    if (
        not content.startswith(b"WARC/")
        or size is None
        or len(body) < size
        or body[size:].strip()
    ):
        raise ValueError(f"The gzip member {location} is not one WARC record")
    http_headers, payload = {}, body[:size]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers_and_body(payload)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
    else:
        expected_digest = digest
        digest = _sha1_base32(payload)
        size = len(payload)
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest != digest
        ):
            if (
                "transfer-encoding" not in http_headers
                and "warc-truncated" not in headers
            ):
                raise ValueError(f"The payload of {location} contradicts its digest")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "captured_at": (
            datetime.fromisoformat(headers["warc-date"])
            if "warc-date" in headers
            else None
        ),
        "payload_bytes": size,
        "payload_digest": digest or None,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
