"""Serialization and validation of individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from datetime import datetime

from tillstar.llm.zstd_frames import ArchiveError

# WARC format constants.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
# Custom header that links a record to its source row.
_PAGE_ID_HEADER = "Page-ID"


def build_page_record(page: Mapping, captured_at: str) -> bytes:
    """Build a response record, or a revisit record with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http_headers if is_revisit else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_header_url(page["url"] or "about:blank"),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": f"sha1:{_encode_base32(hashlib.sha1(payload).digest())}",
        _PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSIONS[-1], lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse exactly one record into its fields. Raise ``ArchiveError`` if it is malformed.

    Validates the version, required headers, content length, trailing blank lines and any digests.
    The payload of an HTTP message is its raw body. Revisit records have no payload.
    """
    header_block, separator, remainder = record.partition(_BLANK_LINE)
    version, _, lines = header_block.partition(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise ArchiveError("the frame does not begin with a WARC header")
    headers = _parse_headers(lines)
    _validate_headers(headers)
    length = int(headers["content-length"])
    if remainder[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"the record does not end after its Content-Length of {length}"
        )

    payload = block = remainder[:length]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        boundary = _END_OF_HTTP_HEADERS.search(block)
        payload = block[boundary.end() :] if boundary else b""
    if headers["warc-type"] == "revisit":
        payload = None
    elif not headers.keys() & {"warc-truncated", "warc-segment-number"}:
        _verify_digest(headers, "warc-payload-digest", payload)
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "page_id": page_id,
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": None if payload is None else len(payload),
        "headers": list(headers.items()),
        "payload": payload,
    }


def _parse_headers(lines: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining repeated headers with commas."""
    try:
        unfolded = _HEADER_CONTINUATION.sub(" ", lines.decode())
    except UnicodeDecodeError as error:
        raise ArchiveError("the header is not UTF-8") from error
    headers: dict[str, str] = {}
    for line in unfolded.split("\r\n"):
        if not (field := _HEADER_FIELD.fullmatch(line)):
            raise ArchiveError(f"malformed header line {line[:80]!r}")
        name = field[1].lower()
        value = field[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _validate_headers(headers: Mapping[str, str]) -> None:
    required = (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    )
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"missing header {', '.join(missing)}")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise ArchiveError("Content-Length is not a number")
    if not re.fullmatch(r"<[^\s<>]+>", headers["warc-record-id"]):
        raise ArchiveError("WARC-Record-ID is not a URI in angle brackets")
    date = headers["warc-date"]
    try:
        # Reduced-precision dates (YYYY or YYYY-MM) are valid.
        datetime.fromisoformat(date if len(date) > 7 else f"{date}-01-01"[:10])
    except ValueError as error:
        raise ArchiveError("WARC-Date is not an ISO 8601 time") from error


def _verify_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.upper().rstrip("=") not in (
            _encode_base32(digest),
            digest.hex().upper(),
        ):
            raise ArchiveError(f"the content does not match {name}")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _escape_header_url(url: str) -> str:
    """Percent-encode characters that could terminate the header line or be stripped from it."""
    return re.sub(r"[\x00-\x20\x7f<>]", lambda match: f"%{ord(match[0]):02X}", url)
