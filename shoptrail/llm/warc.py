"""Read and write web pages as WARC 1.1 archives with deduplicated payloads.

Each record is a separate gzip member, so it can be fetched by offset. The Parquet table `manifest` lists the archives.
Unlisted archives are ignored, so orphan files from failed or duplicate task attempts are harmless.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    current_timezone,
    date_format,
    lit,
    sha2,
    struct,
    unhex,
)

from shoptrail.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    Batches,
    map_batches,
    resolve_filesystem,
    slices,
)
from shoptrail.operators.skew import lookup_join, get_shuffle_partitions
from shoptrail.reuse import materialize, write_and_read

# The profile that the WARC standard defines for a revisit whose payload is unchanged.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BUFFER_BYTES = 1 << 14
_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"


class Capture(NamedTuple):
    """A parsed WARC record. `payload_bytes` and `payload_digest` describe the full payload, even for a revisit."""

    page_id: int | None
    url: str
    timestamp: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    archive: str
    offset: int
    length: int


_CAPTURE_SCHEMA = (
    "page_id long, url string, timestamp string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` gets the response record and the
    rest get revisit records. Rows tied for the largest id, such as duplicate rows, are all responses; null ids sort
    lowest. A null `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, and a null
    `captured_at` becomes the Unix epoch. Characters that are invalid in a header are percent-encoded. The writer rolls
    over to a new archive on reaching `archive_bytes`. Other columns are ignored, empty input produces an empty
    manifest, and an existing manifest is not overwritten.
    """
    captured_at_utc = convert_timezone(
        current_timezone(), lit("UTC"), captured_at.cast("timestamp_ntz")
    )
    date = coalesce(
        date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        lit("1970-01-01T00:00:00Z"),
    )
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", date.alias("date"), payload.alias("payload")
    )
    # Deduplicate on SHA-256: the archive identifies payloads by SHA-1, which is vulnerable to crafted collisions.
    records = records.withColumn("content", unhex(sha2("payload", 256)))
    metadata = materialize(
        records.filter(F.length("payload") >= min_revisit_bytes).drop("payload"),
        "payloads",
    )
    original = F.max(struct("page_id", "url", "date")).alias("original")
    content_groups = metadata.groupBy("content").agg(
        original, count("*").alias("copies")
    )
    originals = materialize(
        content_groups.filter(col("copies") > 1).drop("copies"), "originals"
    )

    def write_partition(batches: Batches) -> Iterator[list]:
        page_iter = chain.from_iterable(
            batch.to_pylist() for batch in slices(batches, "payload")
        )
        for first_page in page_iter:
            name = (
                f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
            )
            yield [
                [value]
                for value in _write_archive(
                    directory, name, chain([first_page], page_iter), archive_bytes
                )
            ]

    with_originals = lookup_join(
        records, originals, "content", "left", skewed_like=metadata
    ).drop("content")
    return write_and_read(
        map_batches(with_originals, write_partition, _MANIFEST_SCHEMA),
        f"{directory}/manifest",
    )


def read_archives(
    spark: SparkSession, directory: str, with_payloads: bool = True
) -> DataFrame:
    """Return one row per record with the `Capture` fields. A truncated archive or digest mismatch fails the read."""

    def read_partition(batches: Batches) -> Iterator[list]:
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            filesystem, path = resolve_filesystem(f"{directory}/{name}")
            captures, buffered_bytes = [], 0
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=SLICE_BYTES
            ) as file:
                for offset, length, record in _iter_gzip_members(file):
                    capture = _parse_record(record, name, offset, length)
                    captures.append(
                        capture if with_payloads else capture._replace(payload=None)
                    )
                    buffered_bytes += len(captures[-1].payload or b"")
                    if buffered_bytes >= SLICE_BYTES or len(captures) >= SLICE_ROWS:
                        yield list(zip(*captures))
                        captures, buffered_bytes = [], 0
            if captures:
                yield list(zip(*captures))

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    records = map_batches(
        manifest.repartitionByRange(get_shuffle_partitions(manifest), "archive"),
        read_partition,
        _CAPTURE_SCHEMA,
    )
    return records if with_payloads else records.drop("payload")


def fetch_capture(directory: str, archive: str, offset: int, length: int) -> Capture:
    """Read a single record using the archive name, offset and length from an index row."""
    filesystem, path = resolve_filesystem(f"{directory}/{archive}")
    with filesystem.open_input_file(path) as file:
        return _parse_record(
            zlib.decompress(file.read_at(length, offset), _GZIP_WBITS),
            archive,
            offset,
            length,
        )


def _write_archive(
    directory: str, name: str, pages: Iterator[dict], archive_bytes: int
) -> tuple[str, int, int]:
    filesystem, path = resolve_filesystem(directory)
    filesystem.create_dir(path)
    record_count = bytes_written = 0
    with filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=SLICE_BYTES
    ) as file:
        for page in pages:
            bytes_written += file.write(
                zlib.compress(_serialize_record(page), level=1, wbits=_GZIP_WBITS)
            )
            record_count += 1
            if bytes_written >= archive_bytes:
                break
    return name, record_count, bytes_written


def _serialize_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes, archive: str, offset: int, length: int) -> Capture:
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "revisit":
        payload = None
        payload_bytes = int(_fields(http_header)["Content-Length"])
    elif _payload_digest(payload) == digest:
        payload_bytes = len(payload)
    else:
        raise ValueError(
            f"the payload at byte {offset} of {archive} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"]
    date = fields["WARC-Date"]
    return Capture(
        page_id,
        url,
        date,
        record_type,
        refers_to,
        payload_bytes,
        digest,
        payload,
        archive,
        offset,
        length,
    )


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = buffer or file.read(_READ_BUFFER_BYTES)
            buffer = b""
            if not chunk:
                raise EOFError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk) - len(decompressor.unused_data)
        yield offset, length, b"".join(parts)
        offset = offset + length
        buffer = decompressor.unused_data


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
