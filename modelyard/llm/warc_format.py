"""Serialize and parse ``.warc.zst`` files: an optional dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Frame magic numbers. Skippable frames allow any value in the low four bits; WARC reserves one for the dictionary.
DATA_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# Supported WARC versions and the header fields required in every record.
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` formatted for a WARC digest header."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete, uncompressed WARC record."""
    return serialize_message(
        SUPPORTED_VERSIONS[-1],
        {**fields, "Content-Length": len(block)},
        block + _HEADER_TERMINATOR,
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the dictionary frame that starts an archive, or empty bytes if there is no dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record with its frame ``offset``, holding one record in memory at a time.

    A corrupt record yields only ``offset`` and ``error``, and reading continues. If a frame boundary can't be
    found or the dictionary is invalid, reading stops after the error entry.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == DATA_FRAME_MAGIC:
                frame = magic_bytes + _read_rest_of_frame(stream, max_record_bytes)
                try:
                    record = parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except (WarcError, zstandard.ZstdError) as error:
                    record = {"error": str(error)}
                yield {"offset": offset, **record}
            elif magic & ~0xF == SKIPPABLE_FRAME_MAGIC:
                content = _read_exact(
                    stream,
                    int.from_bytes(_read_exact(stream, 4), "little"),
                    max_record_bytes,
                )
                if magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = _load_dictionary_decompressor(
                        content, max_record_bytes
                    )
            else:
                raise WarcError("not a Zstandard frame")
            offset = stream.tell()
    except (WarcError, zstandard.ZstdError) as error:
        yield {
            "offset": offset,
            "error": f"{error}; the rest of the archive can't be read",
        }


def parse_record(data: bytes) -> dict:
    """Validate a record and parse it into ``headers``, ``http_status``, ``http_headers`` and ``payload``."""
    header_bytes, _, rest = data.partition(_HEADER_TERMINATOR)
    version, headers = _parse_headers(header_bytes, strict=True)
    if version not in SUPPORTED_VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    if missing := [name for name in MANDATORY_FIELDS if not headers.get(name)]:
        raise WarcError(f"missing field {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("malformed WARC-Date")
    if not rest.endswith(_HEADER_TERMINATOR):
        raise WarcError("the record doesn't end with two line breaks")
    block = rest[: -len(_HEADER_TERMINATOR)]
    if not re.fullmatch("[0-9]{1,20}", length := headers["content-length"]) or int(
        length
    ) != len(block):
        raise WarcError(
            f"Content-Length is {length[:20]} but the block has {len(block)} bytes"
        )
    _verify_digest(headers, "warc-block-digest", block)

    record = {"headers": headers, "payload": block}
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_bytes, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        start_line, http_headers = _parse_headers(http_header_bytes, strict=False)
        status_match = re.match(r"HTTP/\S+ ([0-9]{3})", start_line)
        record |= {
            "http_status": status_match and int(status_match[1]),
            "http_headers": http_headers,
            "payload": b"".join(body),
        }
    # Skip the payload digest check where the stored bytes may differ from the bytes that were hashed.
    is_partial = headers["warc-type"] == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and "transfer-encoding" not in record.get("http_headers", ()):
        _verify_digest(headers, "warc-payload-digest", record["payload"])
    return record


def _parse_headers(header_bytes: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields keyed by lowercase name. Repeated fields are joined with commas."""
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and name:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise WarcError(f"malformed header line {line[:40]!r}")
    return start_line.rstrip("\r"), fields


def _verify_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcError(f"{field} doesn't match the content")


def _read_rest_of_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the rest of a frame without decompressing it, using the sizes in its block headers (RFC 8878)."""
    frame = bytearray(_read_exact(stream, 1))
    flags = frame[0]
    single_segment = flags >> 5 & 1
    frame += _read_exact(
        stream,
        (1 - single_segment)
        + (0, 1, 2, 4)[flags & 3]
        + (single_segment, 2, 4, 8)[flags >> 6],
    )
    is_last_block = False
    while not is_last_block:
        frame += _read_exact(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        frame += _read_exact(
            stream, 1 if is_rle_block else header >> 3, max_bytes - len(frame)
        )
    return bytes(frame + _read_exact(stream, 4 if flags & 4 else 0))


def _read_exact(stream: BinaryIO, size: int, max_bytes: int | None = None) -> bytes:
    if max_bytes is not None and size > max_bytes:
        raise WarcError("a frame is larger than max_record_bytes")
    if len(data := stream.read(size)) < size:
        raise WarcError("the archive ends inside a frame")
    return data


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError("the record is larger than max_record_bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _load_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == DATA_FRAME_MAGIC:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
