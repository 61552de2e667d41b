"""Parse and serialise WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

Fields = dict[str, str]

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or fails validation. The message is a short error code."""


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as conventionally used in WARC."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"%b%b\r\n\r\n" % (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
        block,
    )


def parse_fields(header: bytes) -> Fields:
    """Parse header fields into a dict keyed by lowercase name, skipping the version or status line."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_int_field(fields: Fields, name: str) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        value = int(fields[name])
    except (KeyError, ValueError):
        return None
    return value if -(1 << 63) <= value < 1 << 63 else None


def read_records(stream: BinaryIO) -> Iterator[tuple[bytes, Fields, bytes]]:
    """Yield each record's raw header, parsed fields and block. Only Content-Length delimits a block."""
    while line := stream.readline():
        if line == b"\r\n":
            continue
        lines = [line]
        while (line := stream.readline()) not in (b"\r\n", b""):
            lines.append(line)
        header = b"".join(lines)
        fields = parse_fields(header)
        length = parse_int_field(fields, "content-length")
        if (
            not header.startswith(b"WARC/")
            or length is None
            or not 0 <= length < 1 << 31
        ):
            raise CorruptRecordError("bad_header")
        block = stream.read(length)
        if len(block) < length:
            raise CorruptRecordError("truncated_file")
        yield header, fields, block


def join_segments(segments: Iterable[tuple[Fields, bytes]]) -> tuple[bytes, int]:
    """Reassemble sorted segments and return the complete block and the segment count.

    Duplicate segments are ignored.
    """
    blocks: list[bytes] = []
    total_length = None
    for fields, block in segments:
        segment_number = parse_int_field(fields, "warc-segment-number")
        if segment_number == len(blocks) + 1:
            blocks.append(block)
            total_length = parse_int_field(fields, "warc-segment-total-length")
        elif not blocks or segment_number != len(blocks):
            raise CorruptRecordError("missing_segment")
        elif block != blocks[-1]:
            raise CorruptRecordError("conflicting_segments")
    if total_length is None:
        raise CorruptRecordError("missing_segment")
    if total_length != sum(map(len, blocks)):
        raise CorruptRecordError("length_mismatch")
    return b"".join(blocks), len(blocks)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join([b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if end == start:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        offset = end + 2
    raise CorruptRecordError("bad_chunking")


def split_http_response(block: bytes) -> tuple[Fields, bytes]:
    """Split an HTTP response into header fields and body. A non-HTTP block is returned whole as the body."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    header, _, body = block.partition(b"\r\n\r\n")
    return parse_fields(header), body
