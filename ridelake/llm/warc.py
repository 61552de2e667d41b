"""Write pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import base64
import gzip
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from ridelake.llm import warc_format
from ridelake.llm.batches import map_rows
from ridelake.llm.documents import sanitise_text
from ridelake.llm.warc_format import CorruptRecordError, Fields, parse_int_field
from ridelake.operators.skew import join_with_salting
from ridelake.sources.folders import Folder
from ridelake.workspace import Scratch

RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "refers_to long, archive string, segments int, payload binary, payload_bytes long, "
    "payload_digest string, problem string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    revisit_min_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 8 << 10,
    file_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in the new directory ``path``.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records. Responses use chunked transfer encoding and are
    segmented if the block exceeds ``segment_bytes``, which keeps a file's total block size within
    ``file_bytes`` for any page size. Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Null ids sort lowest, and
    one of any duplicate rows is chosen as the response. Empty input gives a directory with no records.
    Spark commits the files, so task retries leave no partial output. Other columns are ignored
    regardless of their names.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            fields, block = _build_capture_record(date, chunk_bytes, *row)
            for record in _serialise_segments(fields, block, segment_bytes):
                yield (_gzip_without_trailing_zero(record),)

    payloads = pages.select(
        col(id_col).cast("long").alias("page_id"),
        sanitise_text(url_col).alias("url"),
        sanitise_text(html_col).cast("binary").alias("payload"),
    )
    with Scratch(pages.sparkSession) as scratch:
        records = map_rows(
            _prepare_captures(payloads, revisit_min_bytes, scratch),
            serialise_partition,
            "value binary",
        )
        writer = records.select(col("value").cast("string")).write
        writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1)).text(
            path, "none", "\0"
        )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per logical record.

    Segments may span files. They are grouped by origin record id, sorted, and validated against the
    declared total length. Only segments are shuffled, at the cost of a second scan. Chunked transfer
    encoding is removed from ``payload``, which is verified against the record's SHA-1 digest.
    Revisit records have a null ``payload`` and report the declared length and digest of the full payload.

    A corrupt record is returned with an error code in ``problem`` and a null payload, length and digest.
    If corruption makes the rest of a file unreadable, one such row follows the records read so far.
    Each task holds one file in memory at a time, as stored on disk.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    files = reader.load(path).select("path", "content")
    segments = map_rows(
        files,
        _read_segments,
        "origin string, number long, archive string, header binary, block binary",
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "archive"
    )
    return map_rows(files, _read_unsegmented_records, RECORDS_SCHEMA).unionByName(
        map_rows(sorted_segments, _reassemble_records, RECORDS_SCHEMA)
    )


def _prepare_captures(
    payloads: DataFrame, revisit_min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each page's ``_build_capture_record`` arguments, dropping duplicate payloads before the shuffle."""
    is_dedup_candidate = octet_length("payload") >= revisit_min_bytes
    candidates = payloads.filter(is_dedup_candidate).withColumn(
        "content", sha2("payload", 256)
    )
    responses = (
        candidates.groupBy(col("content").alias("name"))
        .agg(F.max(struct("page_id", "url", "payload")).alias("page"))
        .select("name", "page.*")
    )
    row_id = monotonically_increasing_id().cast("string")
    if revisit_min_bytes > 0:
        small_payloads = payloads.filter(~is_dedup_candidate).withColumn(
            "name", concat(lit("small"), row_id)
        )
        responses = responses.unionByName(small_payloads)

    with_metadata = candidates.withColumns(
        {"name": row_id, "sha1": F.sha1("payload"), "size": length("payload")}
    )
    pages = scratch.pin(with_metadata.drop("payload"))
    payload_groups = pages.groupBy("content").agg(
        F.max(struct("page_id", "url", "name")).alias("response"),
        count("*").alias("copies"),
    )
    revisits = (
        join_with_salting(
            pages,
            scratch.pin(payload_groups.filter("copies > 1")),
            ["content"],
            "copies",
            "name",
        )
        .filter("name != response.name")
        .withColumn("refers_to", col("response.page_id"))
    )
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.select(
        "name", "page_id", "url", "payload", "content", "refers_to", "sha1", "size"
    )


def _build_capture_record(
    date: str,
    chunk_bytes: int,
    record_key: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    response_key: str | None,
    refers_to: int | None,
    sha1: str | None,
    size: int | None,
) -> tuple[dict, bytes]:
    """Build the header fields and block of a response record, or of a revisit record if ``payload`` is None."""
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _make_record_id(date + record_key),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else "about:blank"
        ),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if payload is not None:
        fields["WARC-Payload-Digest"] = f"sha1:{warc_format.sha1_base32(payload)}"
        body = warc_format.encode_chunked(payload, chunk_bytes)
        return (
            fields,
            _HTTP_RESPONSE_HEADER + b"Transfer-Encoding: chunked\r\n\r\n" + body,
        )
    fields["WARC-Payload-Digest"] = (
        f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"
    )
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _make_record_id(date + response_key)
    fields["Refers-To-Page-ID"] = refers_to
    return fields, _HTTP_RESPONSE_HEADER + b"Content-Length: %d\r\n\r\n" % size


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialise_segments(
    fields: dict, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialise a record, splitting an oversized block into a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield warc_format.serialise_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield warc_format.serialise_record(
        {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(f"{origin_id}{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield warc_format.serialise_record(continuation, block[start:end])


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Compress a record as a separate gzip member and drop the trailing zero byte.

    Spark's text writer copies bytes unchanged but appends a NUL line separator, which restores that byte.
    It is the high byte of the gzip size field. From 16 MiB it is nonzero, so an empty member is appended.
    """
    member = zlib.compress(record, 1, wbits=31)
    return (member if member[-1] == 0 else member + zlib.compress(b"", wbits=31))[:-1]


def _iter_stored_records(
    content: bytes,
) -> Iterator[tuple[bytes, Fields, bytes] | CorruptRecordError]:
    """Yield a file's records, followed by a ``CorruptRecordError`` if the rest is unreadable."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from warc_format.read_records(stream)
    except CorruptRecordError as error:
        yield error
    except EOFError:
        yield CorruptRecordError("truncated_file")
    except (gzip.BadGzipFile, zlib.error):
        yield CorruptRecordError("bad_compression")


def _read_unsegmented_records(files: Iterator[tuple]) -> Iterator[tuple]:
    for archive, content in files:
        for record in _iter_stored_records(content):
            match record:
                case CorruptRecordError():
                    yield _build_corrupt_row({}, archive, record)
                case _, fields, block if "warc-segment-number" not in fields:
                    yield _build_row(fields, archive, block, 1)


def _read_segments(files: Iterator[tuple]) -> Iterator[tuple]:
    for archive, content in files:
        for record in _iter_stored_records(content):
            match record:
                case header, fields, block if "warc-segment-number" in fields:
                    yield _get_origin_record_id(fields), parse_int_field(
                        fields, "warc-segment-number"
                    ), archive, header, block


def _reassemble_records(segments: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(segments, itemgetter(0)):
        _, _, archive, header, _ = first = next(group)
        fields = warc_format.parse_fields(header)
        parsed_segments = (
            (warc_format.parse_fields(header), block)
            for *_, header, block in chain([first], group)
        )
        try:
            yield _build_row(
                fields, archive, *warc_format.join_segments(parsed_segments)
            )
        except CorruptRecordError as error:
            yield _build_corrupt_row(fields, archive, error)


def _build_row(fields: Fields, archive: str, block: bytes, segments: int) -> tuple:
    try:
        return (
            *_extract_metadata(fields, archive),
            segments,
            *_extract_payload(fields, block),
            None,
        )
    except CorruptRecordError as error:
        return _build_corrupt_row(fields, archive, error)


def _build_corrupt_row(
    fields: Fields, archive: str, error: CorruptRecordError
) -> tuple:
    return *_extract_metadata(fields, archive), None, None, None, None, str(error)


def _get_origin_record_id(fields: Fields) -> str | None:
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _extract_metadata(fields: Fields, archive: str) -> tuple:
    return (
        _get_origin_record_id(fields),
        fields.get("warc-type"),
        parse_int_field(fields, "page-id"),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        parse_int_field(fields, "refers-to-page-id"),
        archive,
    )


def _extract_payload(
    fields: Fields, block: bytes
) -> tuple[bytes | None, int | None, str | None]:
    """Extract the payload, its length and its digest from a complete block."""
    algorithm, _, value = fields.get("warc-payload-digest", "").upper().partition(":")
    declared_digest = value if algorithm == "SHA1" and len(value) == 32 else None
    http_headers, body = warc_format.split_http_response(block)
    if fields.get("warc-type") == "revisit":
        return None, parse_int_field(http_headers, "content-length"), declared_digest
    is_chunked = http_headers.get("transfer-encoding", "").lower().endswith("chunked")
    payload = warc_format.decode_chunked(body) if is_chunked else body
    digest = warc_format.sha1_base32(payload)
    # Some crawlers compute the digest over the raw body, including the chunk framing.
    if declared_digest not in (
        None,
        digest,
    ) and declared_digest != warc_format.sha1_base32(body):
        raise CorruptRecordError("digest_mismatch")
    return payload, len(payload), digest
