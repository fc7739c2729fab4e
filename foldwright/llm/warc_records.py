"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RESPONSE, REVISIT = "response", "revisit"
# Extension header field that stores the page ID.
PAGE_ID = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_MAX_HEADER_BYTES = 2**26
_CHUNK_BYTES = 2**20


class DamagedArchive(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: str | None,
    date: str,
) -> bytes:
    """Serialise a response record or, if ``refers_to`` is set, a revisit record with payload metadata only."""
    block = _HTTP_HEAD % len(payload) + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
        ),
        PAGE_ID: page_id,
        "WARC-Profile": refers_to and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, _RECORD_END])


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's version line, header fields and trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
        continue
    if line and not line.startswith(b"WARC/"):
        raise DamagedArchive("a record does not start with a WARC version")
    header = bytearray(line)
    while header and line not in _BLANK_LINES:
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise DamagedArchive("the fields of a record do not end")
        header += line
    return bytes(header)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, unfolding lines and keeping a repeated field's last value."""
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in parts
        if colon
    }


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the record's content block in chunks, followed by the double-CRLF record terminator."""
    if not (length := fields.get("content-length", "")).isdecimal():
        raise DamagedArchive("a record does not state its length")
    remaining_bytes = int(length)
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise DamagedArchive("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
    yield _RECORD_END


def split_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Split a record into its WARC header fields, HTTP header (None if absent) and raw payload."""
    header, block = _HEADER_END.split(record[: -len(_RECORD_END)], maxsplit=1)
    fields = parse_header_fields(header)
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, None, block
    http_head, *payload = _HEADER_END.split(block, maxsplit=1)
    return fields, http_head.decode("latin-1"), b"".join(payload)


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
