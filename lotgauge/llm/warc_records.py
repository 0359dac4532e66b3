"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is the error code reported in the ``problem`` column."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return _HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response, stripping any chunk sizes, chunk extensions and trailers."""
    headers, separator, body = block.partition(2 * _CRLF)
    if not separator:
        raise WarcFormatError("bad_http")
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        start = size_match.end()
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = start + size + len(_CRLF)
        if body[start + size : position] != _CRLF:
            break
        chunks.append(body[start : start + size])
    raise WarcFormatError("bad_chunks")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + 2 * _CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record, with lowercase field names. Blocks are delimited only by Content-Length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("bad_header")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = parse_int64(fields.get("content-length"))
        if length is None or length < 0:
            raise WarcFormatError("bad_header")
        yield fields, _read_exactly(stream, length)


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the text is missing, invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in bounded chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 2**24)))
        if not chunks[-1]:
            raise WarcFormatError("cut_short")
        length -= len(chunks[-1])
    return b"".join(chunks)
