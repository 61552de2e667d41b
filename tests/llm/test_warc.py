"""Tests for writing and reading WARC archives. The pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest

from ridelake.llm import jobs
from ridelake.llm.warc import read_archives, write_archives
from ridelake.llm.warc_format import CorruptRecordError, decode_chunked
from tests.llm.support import frame, generate_text, sample_rows
from tests.support import assert_rows_equal, collect_rows, get_sample_dir

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nLate: 1\r\n\r\n"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_segmented_records(
    record_id: str,
    message: bytes = CHUNKED_RESPONSE,
    total: int = len(CHUNKED_RESPONSE),
) -> list[bytes]:
    """Split a message into 12 WARC segments, enough for numeric and lexicographic order to differ."""
    parts = [message[start : start + 7] for start in range(0, 77, 7)] + [message[77:]]
    records = [
        make_warc_record(
            parts[0],
            "WARC-Type: response",
            f"WARC-Record-ID: {record_id}",
            "WARC-Segment-Number: 1",
        )
    ]
    for segment_number, part in enumerate(parts[1:], 2):
        fields = [
            f"WARC-Record-ID: {record_id}{segment_number}",
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        last_segment_fields = (
            [f"WARC-Segment-Total-Length: {total}"] if segment_number == 12 else []
        )
        records.append(
            make_warc_record(
                part, "WARC-Type: continuation", *fields, *last_segment_fields
            )
        )
    return records


def test_payloads_round_trip_when_segments_span_files(spark, tmp_path):
    texts = [
        "é🚌\x00" * 300,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n",
        generate_text(1, 20_000),
        "x",
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [(None, "http://example.com/a b\r\nWARC-Type: é", "no id"), (9, None, None)]
    write_archives(
        frame(spark, rows, PAGE_SCHEMA),
        f"{tmp_path}/out",
        segment_bytes=301,
        chunk_bytes=97,
        file_bytes=9000,
    )
    expected = [(page_id, url, text.encode(), None) for page_id, url, text in rows[:4]]
    expected += [
        (None, "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9", b"no id", None),
        (9, "about:blank", b"", None),
    ]
    assert_rows_equal(
        read_archives(spark, f"{tmp_path}/out").select(
            "page_id", "url", "payload", "problem"
        ),
        expected,
    )

    files = list(tmp_path.glob("out/*.warc.gz"))
    assert len(files) > 10
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )
            remaining = decompressor.unused_data


@pytest.mark.usefixtures("tight_limits")
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    rows = [(page_id, "u", "common") for page_id in [None, *range(40), 39]] + [
        (50, "u", "ab"),
        (51, "u", "ab"),
    ]
    write_archives(
        frame(spark, rows, PAGE_SCHEMA), f"{tmp_path}/out", revisit_min_bytes=3
    )
    records_df = read_archives(spark, f"{tmp_path}/out")
    assert_rows_equal(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
        ),
        [
            (39, "response", None, 6, sha1_base32(b"common")),
            *(
                (page_id, "revisit", 39, 6, sha1_base32(b"common"))
                for page_id in [None, *range(40)]
            ),
            *(
                (page_id, "response", None, 2, sha1_base32(b"ab"))
                for page_id in (50, 51)
            ),
        ],
    )
    targets = dict(collect_rows(records_df.select("record_id", "refers_to_record")))
    assert len(targets) == len(rows) and all(
        targets[target] is None for target in targets.values() if target
    )


def test_reassembles_and_validates_externally_written_segments(spark, tmp_path):
    valid_segments = make_segmented_records("sound")
    gap_segments = make_segmented_records("gap")
    other_records = [
        *gap_segments[:4],
        *gap_segments[5:],
        *make_segmented_records("no end")[:-1],
        *make_segmented_records("no start")[1:],
        *make_segmented_records("short", total=500),
        *make_segmented_records("chunks", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        *make_segmented_records("rival"),
        make_segmented_records("rival", CHUNKED_RESPONSE.upper())[4],
        make_warc_record(
            b"text",
            "WARC-Record-ID: altered",
            f"WARC-Payload-Digest: sha1:{sha1_base32(b'other')}",
        ),
        make_warc_record(b"text", "warc-record-id:\r\n folded", "WARC-Type: resource"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*valid_segments[:4:-1], *other_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[:7]))
    )
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"ok", "WARC-Record-ID: before")
        + make_warc_record(b"x" * 50)[:-20]
    )
    (tmp_path / "junk.warc").write_bytes(b"not an archive")
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select(
            "record_id", "segments", "payload", "problem"
        ),
        [
            ("sound", 12, b"abc0123456789", None),
            ("folded", 1, b"text", None),
            ("before", 1, b"ok", None),
            *(
                (record_id, None, None, "missing_segment")
                for record_id in ("gap", "no end", "no start")
            ),
            ("short", None, None, "length_mismatch"),
            ("chunks", None, None, "bad_chunking"),
            ("rival", None, None, "conflicting_segments"),
            ("altered", None, None, "digest_mismatch"),
            (None, None, None, "truncated_file"),
            (None, None, None, "bad_header"),
        ],
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"-1\r\n\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(CorruptRecordError):
        decode_chunked(body)


def test_empty_input(spark, tmp_path):
    write_archives(frame(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
    assert collect_rows(read_archives(spark, f"{tmp_path}/out")) == []


def test_sample_round_trip(spark):
    payloads = [
        (page_id, html.encode())
        for page_id, html in sample_rows("pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), sha1_base32(payload), "response", None, None)
        for page_id, payload in payloads
    ]
    assert_rows_equal(
        jobs.archive_round_trip(spark, get_sample_dir()).drop("segments"), expected
    )
