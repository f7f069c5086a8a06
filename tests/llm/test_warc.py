"""Tests for WARC round trips, third-party archives and corruption. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from starweave.llm import warc_format
from starweave.llm.warc import (
    ArchiveParams,
    find_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from starweave.llm.warc_format import (
    DamagedArchive,
    Record,
    compress_record,
    read_members,
)
from starweave.sources.literals import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows

FAKE_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"

PAGES = [
    *(
        (i, f"https://example.org/{i}", prose(i % 3 and i, 40))
        for i in range(150, 0, -1)
    ),
    (200, "https://example.org/a", "x" * 99),
    (201, "https://example.org/a", "x" * 99),
    (202, None, "é" * 50),
    (203, "https://example.org/ä b\r\nWARC-Type: other", "é" * 50),
    (None, "https://example.org/nameless", "é" * 50),
    (204, "https://example.org/null", None),
    (205, "", ""),
    (206, "https://example.org/long", prose("long", 100_000)),
    (-1, "https://example.org/twice", FAKE_WARC_RECORD * 5),
    (-1, "https://example.org/twice", FAKE_WARC_RECORD * 5),
    (207, "https://example.org/thrice", FAKE_WARC_RECORD * 5),
]


def table(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def expected_report() -> list[tuple]:
    report = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            i for i, _, other_html in PAGES if other_html == html and i is not None
        )
        revisit = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id != original_id
            else None
        )
        digest = hashlib.sha256(payload).hexdigest()
        report.append((page_id, len(payload), digest, *(revisit or ("response", None))))
    return report


def make_resource_record(content: bytes, **fields: str) -> bytes:
    return compress_record({"WARC-Type": "resource", **fields}, content, 6)


def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path):
    output_dir = tmp_path / "with space"
    files = write_archives(
        table(spark, PAGES), str(output_dir), ArchiveParams(file_bytes=10_000)
    )
    records = read_archives(files)
    assert_same_rows(resolve_revisits(records), expected_report())
    assert files.count() == find_archives(spark, str(output_dir)).count() > 5

    rows = read_archives(find_archives(spark, str(output_dir))).collect()
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for row in rows:
        assert row.payload == (
            payloads[row.page_id] if row.record_type == "response" else b""
        )
    urls = {row.page_id: row.url for row in rows}
    assert urls[202] == "about:blank"
    assert urls[203] == "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20other"

    for row in random.Random(0).sample(rows, 10):
        archive_bytes = (
            output_dir / "archives" / row.file.rpartition("/")[2]
        ).read_bytes()
        assert (
            row.record_id.encode() in gzip.decompress(archive_bytes[row.offset :])[:200]
        )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES), str(output_dir))


def test_empty_input_produces_no_files_or_rows(spark, tmp_path):
    files = write_archives(table(spark, []), str(tmp_path))
    assert files.count() == resolve_revisits(read_archives(files)).count() == 0


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 15])
def test_reads_gzip_members_across_buffer_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    members = [
        make_resource_record(content)
        for content in (b"", b"one", random.Random(0).randbytes(900))
    ]
    actual = list(read_members(io.BytesIO(b"".join(members))))
    assert [offset for offset, _ in actual] == [
        0,
        len(members[0]),
        len(members[0] + members[1]),
    ]
    assert [content for _, content in actual] == [
        gzip.decompress(member) for member in members
    ]


def test_parses_legacy_warc_record():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    block = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\nhello"
    record = Record.parse(
        b"WARC/1.0\r\nwarc-type: response\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nCONTENT-LENGTH: %d\r\n\r\n%s\r\n\r\n"
        % (digest, len(block), block)
    )
    record.verify()
    assert record.payload == b"hello"
    assert record.fields["content-type"] == "application/http; msgtype=response"


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # These records are corrupted on purpose.
    intact = gzip.decompress(make_resource_record(b"intact"))
    members = [
        gzip.compress(intact.replace(b"intact", b"edited")),
        gzip.compress(intact.replace(b"Content-Length: 6", b"Content-Length: 5")),
        make_resource_record(b"intact", **{"WARC-Payload-Digest": "sha256:00"}),
        gzip.compress(b"not a record"),
        make_resource_record(b"intact"),
        make_resource_record(b"cut off")[:-3],
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    files = find_archives(spark, str(tmp_path))
    rows = read_archives(files, strict=False).collect()
    assert [row.payload for row in rows] == [None] * 4 + [b"intact", None]
    expected_errors = [
        "block-digest",
        "5 bytes",
        "payload-digest",
        "no WARC header",
        "None",
        "cut off",
    ]
    assert all(error in str(row.problem) for error, row in zip(expected_errors, rows))
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(files).collect()


def test_gzip_checksum_mismatch_raises():
    member = bytearray(make_resource_record(b"intact"))
    member[-6] ^= 1
    with pytest.raises(DamagedArchive):
        list(read_members(io.BytesIO(member)))
