"""Tests for WARC round trips and corruption detection. All pages and corrupt records are synthetic."""

import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from modelyard.llm.corpus import TABLE_SCHEMAS
from modelyard.llm.warc import read_warc, write_warc
from modelyard.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_FRAME_MAGIC,
    labelled_digest,
    read_records,
)
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import collect_records

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
    b"Note: folded\r\n\tline\r\nWARC-Block-Digest: "
    + labelled_digest(b"hello").encode()
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_zstd_frame(record, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(archive, max_record_bytes=10_000):
    return list(read_records(io.BytesIO(archive), max_record_bytes))


@pytest.mark.parametrize("compressed", [False, True])
def test_loads_dictionary_from_leading_frame(compressed):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(30, seed).encode() for seed in range(200)]
    )
    content = (
        make_zstd_frame(dictionary.as_bytes()) if compressed else dictionary.as_bytes()
    )
    frames = [
        make_skippable_frame(DICTIONARY_FRAME_MAGIC, content),
        make_zstd_frame(RECORD, dict_data=dictionary),
        make_skippable_frame(SKIPPABLE_FRAME_MAGIC, b"an extension"),
        make_zstd_frame(RECORD, dict_data=dictionary, write_content_size=False),
    ]
    actual = [
        (row["offset"], row["payload"], row["headers"]["note"])
        for row in read(b"".join(frames))
    ]
    assert actual == [
        (len(b"".join(frames[:frame_index])), b"hello", "folded line")
        for frame_index in (1, 3)
    ]
    assert "error" in read(frames[1])[0]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"warc-type: resource\r\n", b"", "missing field warc-type"),
        (b"2025-01-02T", b"yesterday ", "WARC-Date"),
        (b"Note:", b"Note", "malformed header"),
        (b"Length: 5", b"Length: 6", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"hello\r\n\r\n", b"hello", "two line breaks"),
        (b"hello", b"jello", "digest"),
        (RECORD, RECORD * 2, "Content-Length"),
        (b"hello", b"h" * 20_000, "max_record_bytes"),
    ],
    ids=range(10),
)
def test_reports_invalid_record_and_continues_reading(old, new, complaint):
    invalid_record, valid_record = read(
        make_zstd_frame(RECORD.replace(old, new)) + make_zstd_frame(RECORD)
    )
    assert complaint in invalid_record["error"] and valid_record["payload"] == b"hello"


def test_detects_checksum_mismatch_truncation_and_trailing_garbage():
    frame = make_zstd_frame(RECORD)
    assert "checksum" in read(frame[:-1] + bytes([frame[-1] ^ 1]))[0]["error"]
    for tail in [b"plain text", *(frame[:length] for length in range(1, len(frame)))]:
        assert ["error" in row for row in read(frame + tail)] == [False, True]


def test_corrupt_archive_fails_job_unless_fail_fast_is_disabled(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        make_zstd_frame(RECORD) + make_zstd_frame(RECORD)[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()
    rows = collect_records(read_warc(spark, str(tmp_path), fail_fast=False), "offset")
    assert [(row["payload"], bool(row["error"])) for row in rows] == [
        (b"hello", False),
        (None, True),
    ]
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("streamed", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, request, streamed):
    if streamed:
        request.getfixturevalue("as_if_large")
    bodies = [
        *EDGE_CASE_TEXTS,
        RECORD.decode(),
        generate_text(2000, 0) * 300,
        *(f"<p>{generate_text(80, n % 150)}</p>" for n in range(200)),
    ]
    urls = [
        None,
        "",
        "http://example.org/ä b\r\nWARC-Type: fake",
        "http://example.org/?q=1",
    ]
    rows = [(page_id, urls[page_id % 4], body) for page_id, body in enumerate(bodies)]
    rows += [
        rows[4],
        rows[-1],
        (None, None, "a"),
        *[(None, None, "only without an id")] * 2,
    ]
    pages = with_clashing_columns(
        create_small_dataframe(spark, rows, TABLE_SCHEMAS["pages"]).coalesce(2),
        "payload",
        "original",
    )
    output_dir = tmp_path / "web archive"
    manifest = collect_records(write_warc(pages, str(output_dir), archive_bytes=20_000))
    assert len(manifest) == len(list(output_dir.glob("*.warc.zst"))) > 2
    assert {path.read_bytes()[:4] for path in output_dir.glob("*.warc.zst")} == {
        struct.pack("<I", DICTIONARY_FRAME_MAGIC)
    }

    result = collect_records(read_warc(spark, str(output_dir), streamed=streamed))
    records = [(dict(row["headers"]), row["payload"]) for row in result]
    assert len({fields["warc-record-id"] for fields, _ in records}) == len(rows)
    responses = {
        fields["warc-record-id"]: body
        for fields, body in records
        if fields["warc-type"] == "response"
    }
    restored = Counter(
        (
            fields.get("page-id"),
            responses[fields.get("warc-refers-to", fields["warc-record-id"])].decode(),
        )
        for fields, _ in records
    )
    assert restored == Counter(
        (None if page_id is None else str(page_id), body or "")
        for page_id, _, body in rows
    )
    assert len(responses) == len({body or "" for _, _, body in rows})


def test_small_payloads_are_not_deduplicated_and_output_is_deterministic(
    spark, tmp_path
):
    pages = create_small_dataframe(
        spark,
        [(3, "u", "ab"), (1, "u", "ab"), (4, "u", "abc"), (2, "u", "abc")],
        TABLE_SCHEMAS["pages"],
    )
    for name in "ab":
        write_warc(
            pages.coalesce(1),
            str(tmp_path / name),
            3,
            captured_at=datetime(2025, 1, 1, tzinfo=UTC),
        )
    assert len({path.read_bytes() for path in tmp_path.glob("*/*.warc.zst")}) == 1
    headers = [
        dict(row["headers"])
        for row in collect_records(read_warc(spark, str(tmp_path / "a")), "offset")
    ]
    assert [fields.get("refers-to-page-id") for fields in headers] == [
        None,
        None,
        None,
        "2",
    ]
