"""Serialisation and parsing of WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload duplicates an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_BYTES = 1 << 20


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page: Mapping[str, Any],
    payload: bytes,
    original: Mapping[str, Any] | None,
    date: str,
) -> bytes:
    """Build a response record for a page (``page_id``, ``url``), or a revisit record if ``original`` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, _RECORD_END])


def _build_record_id(page: Mapping[str, Any], date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr([date, *page.values()])).urn}>"


def _encode_target_uri(page: Mapping[str, Any]) -> str:
    """Return the page URL, percent-encoding any characters that could break a header."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers and byte chunks. Consume all chunks before advancing to the next record."""

    def iter_chunks(header_bytes: bytes, remaining: int) -> Iterator[bytes]:
        yield header_bytes
        while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            remaining -= len(chunk)
            yield chunk
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("a record does not end where its Content-Length says")
        yield _RECORD_END

    while parsed := _read_headers(stream):
        headers, header_bytes = parsed
        yield headers, iter_chunks(header_bytes, int(headers["content-length"]))


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into its ``headers``, ``payload`` and ``payload_sha1``."""
    headers, header_bytes = _read_headers(io.BytesIO(record))
    payload = record[
        len(header_bytes) : len(header_bytes) + int(headers["content-length"])
    ]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload[_HTTP_HEADERS_END.search(payload).end() :]
    return {
        "headers": list(headers.items()),
        "payload": payload,
        "payload_sha1": sha1_base32(payload),
    }


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """Return the next record's headers, keyed by lower-case name, and their raw bytes, or None at EOF.

    The values of a repeated header are joined with commas.
    """
    while (version := stream.readline(_CHUNK_BYTES)).isspace():
        continue
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")

    headers, lines, name = {}, [version], None
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return headers, b"".join([*lines, line])
